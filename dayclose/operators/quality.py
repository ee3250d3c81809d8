"""Data-quality checks the source database would enforce and Parquet does not.

Each check returns violations as (table_name, rule, column_name, row_id).
All rules of one table are evaluated in a single scan: every row yields an
array of the rules it breaks, and ``explode`` turns that into violation rows,
so a clean row produces nothing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayclose.schemas import ALL_SCHEMAS, DEFAULTS, ENUM_COLUMNS, KEYS
from dayclose.session import empty_frame

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "row_id"]

# Required (NOT NULL) columns beyond the key.
_HEADER_REQUIRED = [f.name for f in ALL_SCHEMAS["daily_settlement"].fields
                    if f.name not in ("created_at", "updated_at")]
_DETAIL_REQUIRED = [f.name for f in ALL_SCHEMAS["daily_settlement_detail"].fields
                    if f.name not in ("order_product_id", "order_id", "created_at", "updated_at")]
REQUIRED: dict[str, list[str]] = {
    "daily_settlement": _HEADER_REQUIRED,
    "daily_settlement_detail": _DETAIL_REQUIRED,
    "order_product_snapshot": ["order_product_snapshot_id", "sell_price", "supply_price",
                               "promotion_discount_amount", "point_used_amount",
                               "coupon_discount_amount", "default_delivery_amount"],
}

# Character limits of string columns: 50 for seller names and input enum
# columns, 20 for a detail's status and tax type, 255 for every other string.
_ENUM_LIMIT_50 = {
    "order_product": ["delivery_status"],
    "order_product_snapshot": ["tax_type"],
    "products": ["product_category", "tax_type"],
    "claim": ["claim_type", "claim_status", "extra_fee_payer"],
    "seller": ["seller_name"],
}
_LIMIT_20 = {"daily_settlement_detail": ["settlement_status", "tax_type"]}


def string_limits(table: str) -> dict[str, int]:
    limits = {}
    for f in ALL_SCHEMAS[table].fields:
        if f.dataType.simpleString() == "string":
            limits[f.name] = 255
    for c in _ENUM_LIMIT_50.get(table, []):
        limits[c] = 50
    for c in _LIMIT_20.get(table, []):
        limits[c] = 20
    return limits


def _violations(df: DataFrame, table: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Rows breaking any (rule, column, condition), exploded to one row per finding."""
    key = KEYS[table]
    if not rules:
        return empty_frame(df.sparkSession, "table_name string, rule string, column_name string, row_id bigint")
    found = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
        for rule, col, cond in rules]))
    return (df.select(F.col(key).cast("bigint").alias("row_id"), found.alias("_found"))
              .where(F.size("_found") > 0)
              .select(F.lit(table).alias("table_name"), F.explode("_found").alias("_v"), "row_id")
              .select("table_name", F.col("_v.rule").alias("rule"),
                      F.col("_v.column_name").alias("column_name"), "row_id"))


def check_unique(df: DataFrame, table: str) -> DataFrame:
    """Every copy of a repeated primary key; for headers also repeated (seller, date)."""
    key = KEYS[table]
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    repeats = (df.select(key).join(counted.select(key), key, "left_semi")
                 .select(F.lit(table).alias("table_name"), F.lit("unique").alias("rule"),
                         F.lit(key).alias("column_name"), F.col(key).cast("bigint").alias("row_id")))
    if table != "daily_settlement":
        return repeats
    pair = ["seller_id", "settlement_date"]
    twice = df.groupBy(*pair).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    pairs = (df.select("settlement_id", *pair).join(twice.select(*pair), pair, "left_semi")
               .select(F.lit(table).alias("table_name"), F.lit("unique_seller_date").alias("rule"),
                       F.lit("seller_id,settlement_date").alias("column_name"),
                       F.col("settlement_id").cast("bigint").alias("row_id")))
    return repeats.unionByName(pairs)


def check_references(child: DataFrame, parent: DataFrame, child_table: str, fk: str,
                     parent_key: str) -> DataFrame:
    """Children whose non-NULL reference matches no parent."""
    key = KEYS[child_table]
    parents = parent.select(F.col(parent_key).alias(fk))
    orphans = child.where(F.col(fk).isNotNull()).join(parents, fk, "left_anti")
    return orphans.select(F.lit(child_table).alias("table_name"), F.lit("reference").alias("rule"),
                          F.lit(fk).alias("column_name"), F.col(key).cast("bigint").alias("row_id"))


def check_required(df: DataFrame, table: str) -> DataFrame:
    """NULLs in required columns and strings over their character limit."""
    key = KEYS[table]
    required = REQUIRED.get(table, [key])
    if key not in required:
        required = [key, *required]
    rules = [("required", c, F.col(c).isNull()) for c in required]
    rules += [("too_long", c, F.coalesce(F.char_length(F.col(c)) > limit, F.lit(False)))
              for c, limit in string_limits(table).items()]
    return _violations(df, table, rules)


def check_enums(df: DataFrame, table: str) -> DataFrame:
    """Values outside their enum, compared exactly as stored; NULL is allowed."""
    rules = [("enum", c, F.coalesce(~F.col(c).isin(*values), F.lit(False)))
             for c, values in ENUM_COLUMNS.get(table, {}).items()]
    return _violations(df, table, rules)


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Fill columns absent from the input with their declared defaults.

    Only absent columns are filled; a present column keeps its NULLs. The
    result has the table's declared columns, in order and typed.
    """
    schema = ALL_SCHEMAS[table]
    present = set(df.columns)
    defaults = DEFAULTS.get(table, {})
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            value = defaults[f.name]
            literal = F.lit(Decimal(value)) if f.dataType.typeName() == "decimal" else F.lit(value)
            cols.append(literal.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


# The two declared foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("claim_refund_history", "claim_id", "claim", "claim_id"),
    ("daily_settlement_detail", "daily_settlement_id", "daily_settlement", "settlement_id"),
]

CHECKED_TABLES = ["seller", "buyer", "products", "shop_orders", "order_product",
                  "order_product_snapshot", "claim", "claim_refund_history",
                  "daily_settlement", "daily_settlement_detail"]
