"""Exact-decimal pricing of one order line.

Every expression stays a built-in Column (JVM side, inside whole-stage
codegen). Amounts are never routed through ``double``: a double literal
would turn money into floating point, and a ``decimal(38,18)`` rate would
silently cut products to six places, so the rate is cast to
``decimal(9,6)`` and constants are ``Decimal`` literals.

Intermediate amounts stay unrounded; :func:`to_money` rounds each stored
amount once, half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TAX_RATE = Decimal("0.03")      # flat 3% tax on taxable sales
PERCENT = Decimal("0.01")       # the commission rate is a percentage of margin


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quantity_or_zero(qty: Column | str) -> Column:
    """A missing quantity counts as zero."""
    return F.coalesce(_col(qty), F.lit(0))


def sales_amount(sell: Column | str, qty: Column | str) -> Column:
    """sell price times quantity, exact to the cent: ``decimal(19,2)``."""
    return (_col(sell) * quantity_or_zero(qty)).cast("decimal(19,2)")


def tax_amount(sell: Column | str, qty: Column | str, tax_type: Column | str) -> Column:
    """3% of sales when TAXABLE, 0 when TAX_FREE, unrounded ``decimal(21,4)``.

    Any other tax type, NULL included, stops the job rather than pricing a
    line with a guess.
    """
    tax_type = _col(tax_type)
    taxed = sales_amount(sell, qty) * F.lit(TAX_RATE)
    return (F.when(tax_type == "TAXABLE", taxed)
             .when(tax_type == "TAX_FREE", F.lit(Decimal("0.0000")))
             .otherwise(F.raise_error(F.concat(
                 F.lit("unknown tax_type: "), F.coalesce(tax_type, F.lit("NULL")))))
             .cast("decimal(21,4)"))


def margin_amount(sell: Column | str, supply: Column | str, qty: Column | str) -> Column:
    """(sell − supply) × quantity, exact; negative when supply exceeds sell."""
    return ((_col(sell) - _col(supply)) * quantity_or_zero(qty)).cast("decimal(19,2)")


def commission_rate(rate: Column | str) -> Column:
    """The seller's rate as a six-place decimal percentage; NULL reads as 0."""
    return F.coalesce(_col(rate), F.lit(0.0)).cast("decimal(9,6)")


def commission_amount(margin: Column, rate: Column | str) -> Column:
    """margin × rate ÷ 100, exact and unrounded: ``decimal(32,10)``.

    No floor: a negative margin gives a negative commission.
    """
    return (margin * commission_rate(rate) * F.lit(PERCENT)).cast("decimal(32,10)")


def settlement_amount(sales: Column, points: Column | str, promotion: Column | str,
                      coupon: Column | str, delivery: Column | str,
                      commission: Column, tax: Column) -> Column:
    """Payout before rounding: sales minus the six deductions, ``decimal(38,10)``.

    Deductions apply once per line, not per unit; the result may be negative.
    """
    return (sales - _col(points) - _col(promotion) - _col(coupon) - _col(delivery)
            - commission - tax).cast("decimal(38,10)")


def to_money(amount: Column) -> Column:
    """Round once to stored cents, half away from zero, as ``decimal(15,2)``.

    Under ANSI mode a value beyond ``decimal(15,2)`` fails the job.
    """
    return F.round(amount, 2).cast("decimal(15,2)")
