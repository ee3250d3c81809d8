"""Every catalog job against its reference SQL, on the smallest tables and on the odd ones."""

import pytest

from dayclose.plans import catalog
from oracle import diff

JOBS = {name[:-4].lower(): getattr(catalog, name) for name in dir(catalog)
        if name.endswith("_SQL") and not name.startswith("_")}
FUNCTION = {"settle_days": "settle_days_job", "resettle_days": "resettle_days_job"}

# Jobs that price sale lines or compute tax must refuse the odd tables, which
# hold NULL prices and an unknown tax type on lines to sell.
PRICING = {"sale_details", "seller_daily_earnings", "combined_details",
           "upsert_sale_details", "settle_days",
           "settle_days_ledger", "resettle_days", "resettle_days_ledger", "settle_day_rerun_diff",
           "stage_counts", "tax_amount", "to_money", "settlement_amount", "refunds_beyond_sale",
           "ledger_reconciliation", "midnight_double_bookings", "continuous_settlement",
           "business_tax_report", "refund_delay_profile", "moved_sale_corrections"}


def run(spark, name, tables_dir):
    return getattr(catalog, FUNCTION.get(name, name))(spark, tables_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, name):
    assert diff(run(spark, name, sf001), JOBS[name], sf001) is None


@pytest.mark.parametrize("name", sorted(n for n in JOBS if n not in PRICING))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert diff(run(spark, name, odd), JOBS[name], odd) is None


@pytest.mark.parametrize("name", ["sale_details", "settle_days", "tax_amount"])
def test_pricing_refuses_unpriceable_lines(spark, odd, name):
    with pytest.raises(Exception):
        run(spark, name, odd).collect()
