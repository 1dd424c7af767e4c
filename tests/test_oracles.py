"""Each job against its DuckDB reference query on the sf0.01 tables."""

import pytest

from tillroll.plans import campaigns as c
from tillroll.plans import customer_history as h
from tillroll.plans import insights as i
from tillroll.plans import questions as q
from tillroll.plans import rollups as r
from tests.compare import assert_same_rows, duck

CASES = [
    (r.payments_per_order, r.PAYMENTS_PER_ORDER_SQL),
    (r.returns_per_line, r.RETURNS_PER_LINE_SQL),
    (r.reviews_per_line, r.REVIEWS_PER_LINE_SQL),
    (r.traffic_daily, r.TRAFFIC_DAILY_SQL),
    (r.inventory_monthly, r.INVENTORY_MONTHLY_SQL),
    (q.order_status_counts, q.ORDER_STATUS_COUNTS_SQL),
    (q.reorder_gap_median, q.REORDER_GAP_MEDIAN_SQL),
    (q.cancelled_payment_method, q.CANCELLED_PAYMENT_METHOD_SQL),
    (q.order_lateness_audit, q.ORDER_LATENESS_AUDIT_SQL),
    (q.top_products_by_revenue, q.TOP_PRODUCTS_BY_REVENUE_SQL),
    (q.promo_line_share, q.PROMO_LINE_SHARE_SQL),
    (q.region_delivered_revenue, q.REGION_DELIVERED_REVENUE_SQL),
    (q.monthly_category_sales, q.MONTHLY_CATEGORY_SALES_SQL),
    (q.customer_order_summary, q.CUSTOMER_ORDER_SUMMARY_SQL),
    (q.customer_cohort_retention, q.CUSTOMER_COHORT_RETENTION_SQL),
    (q.age_group_order_rate, q.AGE_GROUP_ORDER_RATE_SQL),
    (q.segment_margin_rank, q.SEGMENT_MARGIN_RANK_SQL),
    (q.category_return_reason, q.CATEGORY_RETURN_REASON_SQL),
    (q.size_return_rate, q.SIZE_RETURN_RATE_SQL),
    (q.promoted_line_return_rate, q.PROMOTED_LINE_RETURN_RATE_SQL),
    (q.installment_payment_value, q.INSTALLMENT_PAYMENT_VALUE_SQL),
    (q.traffic_source_bounce, q.TRAFFIC_SOURCE_BOUNCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, tables_root, folder, job, sql):
    root = f"{tables_root}/{folder}"
    assert_same_rows(job(spark, root), duck(root, sql))


INSIGHT_CASES = [
    (i.promo_channel_discount, i.PROMO_CHANNEL_DISCOUNT_SQL),
    (i.segment_effective_margin, i.SEGMENT_EFFECTIVE_MARGIN_SQL),
    (i.segment_margin_at_risk, i.SEGMENT_MARGIN_AT_RISK_SQL),
    (i.category_inventory_value, i.CATEGORY_INVENTORY_VALUE_SQL),
    (i.category_locked_capital, i.CATEGORY_LOCKED_CAPITAL_SQL),
    (i.region_customer_inventory_mismatch, i.REGION_CUSTOMER_INVENTORY_MISMATCH_SQL),
    (i.monthly_stockout_traffic, i.MONTHLY_STOCKOUT_TRAFFIC_SQL),
    (i.product_stockout_risk, i.PRODUCT_STOCKOUT_RISK_SQL),
    (i.channel_customer_reorder, i.CHANNEL_CUSTOMER_REORDER_SQL),
    (c.promotion_uplift, c.PROMOTION_UPLIFT_SQL),
    (h.customer_dimension_history, h.CUSTOMER_DIMENSION_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", INSIGHT_CASES, ids=[c[0].__name__ for c in INSIGHT_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_insight_matches_reference_sql(spark, tables_root, folder, job, sql):
    root = f"{tables_root}/{folder}"
    assert_same_rows(job(spark, root), duck(root, sql))
