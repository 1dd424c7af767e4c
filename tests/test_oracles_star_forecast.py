"""Star-schema and forecast preparation jobs against DuckDB reference queries."""

import pytest

from tillroll.plans import forecast as f
from tillroll.plans import forecast_sql as fs
from tillroll.plans import star as s
from tests.compare import assert_same_rows, duck

CASES = [
    (s.dim_products_build, s.DIM_PRODUCTS_SQL),
    (s.dim_promotions_build, s.DIM_PROMOTIONS_SQL),
    (s.dim_customers_build, s.DIM_CUSTOMERS_SQL),
    (s.fact_transactions_build, s.FACT_TRANSACTIONS_SQL),
    (s.fact_operations_build, s.FACT_OPERATIONS_SQL),
    (s.raw_duplicate_audit, s.RAW_DUPLICATE_AUDIT_SQL),
    (f.revenue_densify, fs.REVENUE_DENSIFY_SQL),
    (f.calendar_features, fs.CALENDAR_FEATURES_SQL),
    (f.trend_scale, fs.TREND_SCALE_SQL),
    (f.seasonal_month_dow, fs.SEASONAL_MONTH_DOW_SQL),
    (f.seasonal_day_of_year, fs.SEASONAL_DAY_OF_YEAR_SQL),
    (f.expected_values, fs.EXPECTED_VALUES_SQL),
    (f.residual_target, fs.RESIDUAL_TARGET_SQL),
    (f.margin_bounds, fs.MARGIN_BOUNDS_SQL),
    (f.lag_features, fs.LAG_FEATURES_SQL),
    (f.rolling_features, fs.ROLLING_FEATURES_SQL),
    (f.inverted_margin_days, fs.INVERTED_MARGIN_DAYS_SQL),
    (f.seasonal_baseline_forecast, fs.SEASONAL_BASELINE_FORECAST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, tables_root, folder, job, sql):
    root = f"{tables_root}/{folder}"
    assert_same_rows(job(spark, root), duck(root, sql))
