"""Personal data in texts: patterns propose, checksums confirm, context adjusts the score.

Everything is a column expression. ``regexp_extract_all`` gives the matches of a pattern and
``split`` the text between them; their lengths add up to the positions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclose.llm.frames import read_documents

SPAN = "array<struct<start: int, rank: int, kind: string, end: int, score: double>>"

# Spans with a lower score are dropped.
THRESHOLD = 0.5

# How many characters before a span are searched for context words.
CONTEXT_CHARS = 40

CONTEXT_BONUS = 0.3

# Spans that are handled together.
BLOCK = 128

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Account numbers: the country fixes the length. Without that, a match would take in a word in capitals behind the number.
COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def account_pattern() -> str:
    """Account numbers of all countries, in blocks of four or in one. Those of other codes may have any length, up to the next number."""
    known = "|".join(COUNTRIES.values())
    kinds = [f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{(n - 4) // 4}}}" + (f" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") for n, codes in COUNTRIES.items()]
    kinds.append(f"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:(?: (?!(?:{known})[0-9]{{2}}))?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?")
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(kinds)})(?![A-Za-z0-9])"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    return F.call_function("luhn_check", digits(match))


def mod_97(match: Column) -> Column:
    """The account number check: country and check digits go last, letters count from 10, the remainder must be 1."""
    code = F.regexp_replace(match, " ", "")
    turned = F.split(F.concat(F.substring(code, 5, 40), F.substring(code, 1, 4)), "")
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.filter(turned, lambda c: c != ""), F.lit(0),
                       lambda rest, c: (rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97) == 1


@dataclass(frozen=True)
class Kind:
    """What one kind of personal data looks like. ``pattern`` matches in time linear in the text."""

    name: str
    pattern: str
    valid: object  # match -> boolean column
    score: float  # without context words
    context: str


# The first four kinds need no context. Lookbehinds let a search skip the rest of a run that has failed once,
# and possessive loops keep the regular expression engine from recursing on very long ones.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.7, "mail|contact|write|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), 0.6, "ip|host|server|address|login"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])", luhn, 0.7, "card|visa|credit|karte|carte|tarjeta|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(digits(m)).between(10, 15), 0.6, "phone|tel|call|mobile|fax"),
    Kind("iban", account_pattern(), mod_97, 0.6, "iban|account|konto|compte|cuenta"),
    Kind("social_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, "ssn|social|security|tax id"),
)

BASE_KINDS = 4


def in_blocks(items: Column, start: Column, step, item_type: str) -> Column:
    """Go through ``items`` with a state, block by block; returns the states after each block, ``start`` first.

    ``step`` takes a state and an item and returns the next state, whose array ``found`` it may lengthen. As arrays
    are copied each time, ``found`` begins anew with each block, so that the time grows with the number of items.
    """
    fresh = lambda state: state.withField("found", F.array().cast(item_type))

    def states_of(items: Column) -> Column:
        numbers = F.when(F.size(items) > 0, F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int"))).otherwise(F.array())
        return F.aggregate(F.transform(numbers, lambda i: F.slice(items, i * BLOCK + 1, BLOCK)), F.array(start),
                           lambda states, block: F.array_append(states, F.aggregate(block, fresh(F.element_at(states, -1)), step)))

    return F.get(F.transform(F.array(items), states_of), F.lit(0))  # computes the items once, not for each block


def all_found(states: Column) -> Column:
    return F.flatten(F.transform(states, lambda state: state["found"]))


def kind_spans(text: Column, rank: int, kind: Kind) -> Column:
    """The valid spans of one kind in ``text``, which must be a plain column; positions count characters."""
    matches, gaps = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)
    found = "array<struct<start: int, match: string, before: string>>"
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(found).alias("found"))

    def step(state: Column, x: Column) -> Column:
        match = F.coalesce(x["match"], F.lit(""))
        at, before = state["at"] + F.length(x["gap"]), F.right(F.concat(state["before"], x["gap"]), F.lit(CONTEXT_CHARS))
        new = F.struct(at.alias("start"), match.alias("match"), before.alias("before"))
        return F.struct((at + F.length(match)).alias("at"), F.right(F.concat(before, match), F.lit(CONTEXT_CHARS)).alias("before"),
                        F.when(x["match"].isNull() | ~kind.valid(match), state["found"]).otherwise(F.array_append(state["found"], new)).alias("found"))

    def scored(x: Column) -> Column:
        return F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
                        (x["start"] + F.length(x["match"])).alias("end"),
                        (F.lit(kind.score) + F.when(F.lower(x["before"]).rlike(rf"\b(?:{kind.context})"), CONTEXT_BONUS).otherwise(0.0)).alias("score"))

    placed = all_found(in_blocks(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), start, step, found))
    spans = F.filter(F.transform(placed, scored), lambda s: s["score"] >= THRESHOLD)
    return F.when(text.rlike(kind.pattern), spans).otherwise(F.array()).cast(SPAN)


def with_spans(docs: DataFrame, text_col: str = "text", into: str = "spans") -> DataFrame:
    """Add the personal data of each whole text as an array of (start, rank, kind, end, score), by start.

    Matches of one kind don't overlap; those of different kinds may. A null or empty text has none.
    """
    return docs.withColumn(into, F.sort_array(F.concat(*[kind_spans(F.coalesce(docs[text_col], F.lit("")), rank, kind)
                                                         for rank, kind in enumerate(KINDS)])))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace personal data by its kind in brackets, such as ``[email]``; all other columns stay.

    Where spans overlap, the one that starts first names what is replaced, up to the end of the last.
    A null text stays null.
    """
    spans, merged = "_personal_data", "_masked"
    text = F.col(text_col)
    # Overlapping spans become one, of which ``start`` is null in all but the first.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, kind: string, end: int>>").alias("found"))
    part = lambda state, s: F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.array_append(state["found"], F.struct(
        F.when(s["start"] >= state["at"], s["start"]).alias("start"), s["kind"].alias("kind"), F.greatest(state["at"], s["end"]).alias("end"))).alias("found"))
    found = with_spans(docs, text_col, spans).withColumn(merged, all_found(in_blocks(F.col(spans), start, part, "array<struct<start: int, kind: string, end: int>>")))
    # Each block cuts its own section out of the text, up to the end of its last span.
    end_before = lambda i: F.coalesce(F.get(F.col(merged), i - 1)["end"], F.lit(0))

    def masked(block: Column) -> Column:
        first, last = end_before(block * BLOCK), F.get(F.col(merged), F.least((block + 1) * BLOCK, F.size(merged)) - 1)["end"]
        own = F.slice(F.col(merged), block * BLOCK + 1, BLOCK)
        section = F.struct(first.alias("from"), F.substring(text, first + 1, last - first).alias("text"), own.alias("spans"))

        def parts(x: Column) -> Column:
            up_to = lambda i: F.coalesce(F.get(x["spans"], i - 1)["end"], x["from"])
            return F.array_join(F.transform(x["spans"], lambda s, i: F.when(s["start"].isNull(), "").otherwise(F.concat(
                F.substring(x["text"], up_to(i) - x["from"] + 1, s["start"] - up_to(i)), F.lit("["), s["kind"], F.lit("]")))), "")
        return F.get(F.transform(F.array(section), parts), F.lit(0))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(merged) - 1) / BLOCK).cast("int")), masked)
    cut = F.concat(F.array_join(blocks, ""), F.substring(text, end_before(F.size(merged)) + 1, F.length(text)))
    return found.withColumn(text_col, F.when(F.size(merged) > 0, cut).otherwise(text)).drop(spans, merged)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the personal data of all documents: counts of the base kinds, a digest of their spans, and all spans."""
    found = with_spans(read_documents(spark, sf_dir).select("doc_id", "text")).select("doc_id", "spans")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind.name)).cast("long")
    counts = [number(kind).alias(f"n_{kind.name}") for kind in KINDS[:BASE_KINDS]]
    base = F.filter("spans", lambda s: s["rank"] < BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
