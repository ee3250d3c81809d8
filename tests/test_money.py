"""Pricing of single lines, worked by hand."""

from decimal import Decimal

import pytest

from dayclose.operators.sales import price_sales
from dayclose.operators.sales import SALE_INPUT_COLUMNS

# sell, supply, qty, tax type, rate, (points, promotion, coupon, delivery),
# expected sales, tax, commission, payout
CASES = [
    # rounding once: rounded parts would give 10.17
    ("10.50", "10.00", 1, "TAXABLE", 1.0, ("0", "0", "0", "0"), "10.50", "0.32", "0.01", "10.18"),
    # a negative margin gives a negative commission and raises the payout
    ("10.00", "12.00", 3, "TAX_FREE", 10.0, ("0", "0", "0", "0"), "30.00", "0.00", "-0.60", "30.60"),
    # a NULL rate reads as 0
    ("100.00", "50.00", 2, "TAXABLE", None, ("0", "0", "0", "0"), "200.00", "6.00", "0.00", "194.00"),
    # deductions can make the payout negative
    ("5.00", "4.00", 1, "TAX_FREE", 0.0, ("2.50", "2.50", "2.50", "0"), "5.00", "0.00", "0.00", "-2.50"),
    # deductions apply once per line, not per unit
    ("20.00", "10.00", 5, "TAXABLE", 12.5, ("1.00", "1.00", "1.00", "1.00"), "100.00", "3.00", "6.25", "86.75"),
    # the rate is a percentage: 0.1 charges 0.1% of the margin
    ("100000.00", "80000.00", 2, "TAXABLE", 0.1, ("1000", "2000", "0", "3000"),
     "200000.00", "6000.00", "40.00", "187960.00"),
    ("50000.00", "30000.00", 1, "TAXABLE", 0.1, ("0", "5000", "2000", "3000"),
     "50000.00", "1500.00", "20.00", "38480.00"),
    ("30000.00", "20000.00", 1, "TAXABLE", 0.12, ("500", "2000", "2000", "3000"),
     "30000.00", "900.00", "12.00", "21588.00"),
    # a NULL quantity counts as zero
    ("10.00", "5.00", None, "TAXABLE", 5.0, ("0", "0", "0", "1.00"), "0.00", "0.00", "0.00", "-1.00"),
]


def _inputs(spark, rows):
    data = []
    for i, (sell, supply, qty, tax, rate, (points, promo, coupon, delivery), *_rest) in enumerate(rows):
        data.append((i, 1, 1, 1, None, qty, Decimal(sell), Decimal(supply), rate, tax, Decimal(promo),
                     Decimal(coupon), Decimal(points), Decimal(delivery)))
    schema = ("order_product_id long, order_id long, product_id long, seller_id long, settlement_date date, "
              "quantity int, sell_price decimal(19,2), supply_price decimal(19,2), commission_rate double, "
              "tax_type string, promotion_discount_amount decimal(19,2), coupon_discount_amount decimal(19,2), "
              "point_used_amount decimal(19,2), default_delivery_amount decimal(19,2)")
    return spark.createDataFrame(data, schema).select(*SALE_INPUT_COLUMNS)


def test_hand_computed_prices(spark):
    out = {r["order_product_id"]: r for r in price_sales(_inputs(spark, CASES)).collect()}
    for i, case in enumerate(CASES):
        sales, tax, commission, payout = (Decimal(v) for v in case[6:])
        row = out[i]
        assert (row["sales_amount"], row["tax_amount"], row["commission_amount"], row["settlement_amount"]) == \
            (sales, tax, commission, payout), case


def test_types_are_stored_cents(spark):
    schema = dict(price_sales(_inputs(spark, CASES[:1])).dtypes)
    for c in ("tax_amount", "sales_amount", "commission_amount", "settlement_amount", "shipping_fee"):
        assert schema[c] == "decimal(15,2)"


def test_half_cent_rounds_away_from_zero(spark):
    from pyspark.sql import functions as F

    from dayclose.functions.money import to_money

    df = spark.createDataFrame([(Decimal("0.005"),), (Decimal("-0.005"),), (Decimal("0.0049"),)],
                               "x decimal(38,10)")
    got = [r[0] for r in df.select(to_money(F.col("x"))).collect()]
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.00")]


@pytest.mark.parametrize("case", [
    ("10.00", "5.00", 1, "VAT", 1.0, ("0", "0", "0", "0")),          # unknown tax type
    ("10.00", "5.00", 1, None, 1.0, ("0", "0", "0", "0")),           # NULL tax type
])
def test_unknown_tax_type_fails(spark, case):
    with pytest.raises(Exception):
        price_sales(_inputs(spark, [case])).collect()


def test_null_price_fails(spark):
    data = [(1, 1, 1, 1, None, 1, None, Decimal("1.00"), 1.0, "TAXABLE", Decimal("0"), Decimal("0"),
             Decimal("0"), Decimal("0"))]
    schema = ("order_product_id long, order_id long, product_id long, seller_id long, settlement_date date, "
              "quantity int, sell_price decimal(19,2), supply_price decimal(19,2), commission_rate double, "
              "tax_type string, promotion_discount_amount decimal(19,2), coupon_discount_amount decimal(19,2), "
              "point_used_amount decimal(19,2), default_delivery_amount decimal(19,2)")
    with pytest.raises(Exception):
        price_sales(spark.createDataFrame(data, schema)).collect()


def _expected(sell, supply, qty, tax_type, rate, points, promo, coupon, delivery):
    """Brute-force pricing with Python decimals, rounding half away from zero once per amount."""
    from decimal import ROUND_HALF_UP

    cent = Decimal("0.01")
    q = qty or 0
    sales = sell * q
    tax = sales * Decimal("0.03") if tax_type == "TAXABLE" else Decimal(0)
    rate6 = Decimal(repr(rate or 0.0)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    commission = (sell - supply) * q * rate6 / 100
    payout = sales - points - promo - coupon - delivery - commission - tax
    return tuple(v.quantize(cent, rounding=ROUND_HALF_UP) for v in (sales, tax, commission, payout))


def test_random_lines_match_decimal_arithmetic(spark):
    import random

    rng = random.Random(7)
    rows = []
    for i in range(400):
        sell = Decimal(rng.randint(0, 10_000_000)) / 100
        supply = Decimal(rng.randint(0, 10_000_000)) / 100
        qty = rng.choice([None, 0, 1, 2, 3, 7, 50, 999])
        rate = rng.choice([None, 0.0, 0.1, 0.12, 1.0, 2.5, 7.5, 12.5, 33.333333, 100.0])
        tax = rng.choice(["TAXABLE", "TAX_FREE"])
        deductions = [Decimal(rng.randint(0, 500_000)) / 100 for _ in range(4)]
        rows.append((i, 1, 1, 1, None, qty, sell, supply, rate, tax, deductions[1], deductions[2],
                     deductions[0], deductions[3]))
    schema = ("order_product_id long, order_id long, product_id long, seller_id long, settlement_date date, "
              "quantity int, sell_price decimal(19,2), supply_price decimal(19,2), commission_rate double, "
              "tax_type string, promotion_discount_amount decimal(19,2), coupon_discount_amount decimal(19,2), "
              "point_used_amount decimal(19,2), default_delivery_amount decimal(19,2)")
    got = {r["order_product_id"]: (r["sales_amount"], r["tax_amount"], r["commission_amount"],
                                   r["settlement_amount"])
           for r in price_sales(spark.createDataFrame(rows, schema)).collect()}
    for row in rows:
        i, _, _, _, _, qty, sell, supply, rate, tax, promo, coupon, points, delivery = row
        assert got[i] == _expected(sell, supply, qty, tax, rate, points, promo, coupon, delivery), row
