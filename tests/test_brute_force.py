"""Jobs without a reference query, checked against plain pandas / Python versions."""

import datetime as dt
import math
import os
import unicodedata

import pandas as pd
import pytest

from tillroll.functions.calendar import LUNAR_NEW_YEAR_WINDOWS
from tillroll.plans import approx, forecast, questions, star
from tillroll.sources import validation

FOLDERS = ["sf0.01", "odd"]


def pq(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def latest_orders_pd(orders):
    o = orders.sort_values("updated_at").groupby("order_id").tail(1).copy()
    o["order_status"] = o["order_status"].str.strip(" ").str.lower()
    return o


@pytest.mark.parametrize("folder", FOLDERS)
def test_review_title_counts(spark, tables_root, folder):
    root = f"{tables_root}/{folder}"
    reviews = pq(root, "product_reviews")
    reviews = reviews[reviews.review_title.notna()].copy()
    reviews["key"] = reviews.review_title.map(
        lambda t: unicodedata.normalize("NFC", " ".join(unicodedata.normalize("NFC", t).split()).lower()) or None
    )
    reviews = reviews[reviews.key.notna()]
    expected = {
        k: (len(g), g.rating.mean() if g.rating.notna().any() else None, g.review_title.nunique())
        for k, g in reviews.groupby("key")
    }
    got = {r.title_key: (r.reviews, r.avg_rating, r.variants) for r in questions.review_title_counts(spark, root).collect()}
    assert set(got) == set(expected)
    for k, (n, avg, variants) in expected.items():
        assert got[k][0] == n and got[k][2] == variants
        assert (got[k][1] is None and avg is None) or math.isclose(got[k][1], avg, rel_tol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_promo_calendar_by_direct_rule_check(spark, tables_root, folder):
    root = f"{tables_root}/{folder}"
    promos = pq(root, "promotions")
    promos["template"] = promos.promo_name.str.replace(r"[0-9]+", "", regex=True)
    latest = promos.sort_values("start_date").groupby("template").tail(1)
    rules = []
    for r in latest.itertuples():
        s, e = (r.start_date.month, r.start_date.day), (r.end_date.month, r.end_date.day)
        rules.append((s, e, r.template.strip() in ("Rural Special", "Urban Blowout"), r.discount_value))
    got = {r.Date: (r.promo, r.discount) for r in forecast.promo_calendar(spark, root).collect()}
    for day in list(got)[::7]:
        md = (day.month, day.day)
        active = [
            disc
            for s, e, odd_only, disc in rules
            if (s <= md <= e if s <= e else (md >= s or md <= e)) and not (odd_only and day.year % 2 == 0)
        ]
        assert got[day][0] == len(active)
        assert math.isclose(got[day][1], float(sum(active)), abs_tol=1e-9)


def test_lunar_new_year_by_direct_check(spark, sf001):
    got = {r.Date: (r.is_tet, r.pre_tet) for r in forecast.lunar_new_year_effect(spark, sf001).collect()}
    windows = [(dt.date.fromisoformat(s), dt.date.fromisoformat(e)) for s, e in LUNAR_NEW_YEAR_WINDOWS]
    for day, (is_tet, pre) in got.items():
        assert is_tet == int(any(s <= day <= e for s, e in windows))
        runs = [(s - day).days for s, _ in windows if 1 <= (s - day).days <= 30]
        want = math.exp(-runs[0] / 10) if runs and runs[0] < 30 else 0.0
        assert math.isclose(pre, want, abs_tol=1e-12)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fact_join_audit_by_pandas(spark, tables_root, folder):
    root = f"{tables_root}/{folder}"
    lines = pq(root, "order_lines")
    orders = latest_orders_pd(pq(root, "shop_orders"))[["order_id", "customer_id", "order_date"]]
    pay = pq(root, "payments").groupby("order_id").agg(total_payment=("payment_value", "sum")).reset_index()
    pay["payment_method"] = "x"
    rets = pq(root, "product_returns").groupby(["order_id", "product_id"]).size().reset_index()
    got = {r.join_name: r for r in star.fact_join_audit(spark, root).collect()}
    n = len(lines)
    assert [got[k].left_rows for k in ("orders", "payments", "returns", "reviews")] == [n] * 4
    assert got["orders"].left_extra_keys == n - lines.order_id.nunique()
    assert got["returns"].left_extra_keys == n - len(lines[["order_id", "product_id"]].drop_duplicates())
    assert got["orders"].anti_rows == int((~lines.order_id.isin(orders.order_id)).sum())
    matched = lines.merge(orders, on="order_id", how="left")
    complete = matched.customer_id.notna() & matched.order_date.notna()
    assert got["orders"].unmatched_rows == n - int(complete.sum())
    assert got["payments"].anti_rows == int((~lines.order_id.isin(pay.order_id)).sum())
    keys = set(zip(rets.order_id, rets.product_id))
    assert got["returns"].anti_rows == sum((o, p) not in keys for o, p in zip(lines.order_id, lines.product_id))
    assert all(r.right_extra_keys == 0 and r.expansion_pct == 100.0 for r in got.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_manifest_counts_match_builds(spark, tables_root, folder):
    root = f"{tables_root}/{folder}"
    got = {r.table_name: (r.row_count, r.input_tables) for r in star.star_schema_manifest(spark, root).collect()}
    assert got["dim_products"][0] == pq(root, "products").product_id.nunique()
    assert got["dim_promotions"][0] == pq(root, "promotions").promo_id.nunique()
    assert got["dim_customers"][0] == pq(root, "customers").customer_id.nunique()
    assert got["fact_transactions"][0] == len(pq(root, "order_lines"))
    assert got["fact_operations"][0] == len(pq(root, "daily_revenue")[["store_id", "Date"]].drop_duplicates())
    assert {v[1] for v in got.values()} == {12} and len(got) == 5


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_input_validation_by_pandas(spark, tables_root, folder):
    root = f"{tables_root}/{folder}"
    lines, orders, products = pq(root, "order_lines"), pq(root, "shop_orders"), pq(root, "products")
    customers, zips, payments = pq(root, "customers"), pq(root, "zip_areas"), pq(root, "payments")
    want = {
        "orphan_line": int((~lines.order_id.isin(orders.order_id)).sum()),
        "unknown_product": int((~lines.product_id.isin(products.product_id)).sum()),
        "unknown_zip": int((customers.zip.notna() & ~customers.zip.isin(zips.zip)).sum()),
        "null_token_method": int(payments.payment_method.isin(list(validation.NULL_TOKENS)).sum()),
        "null_unit_price": int(lines.unit_price.isna().sum()),
    }
    got = {r.rule: r.bad_rows for r in validation.raw_input_validation(spark, root).collect()}
    assert got == want


def test_missing_input_fails_before_work(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        validation.raw_input_validation(spark, str(tmp_path))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_aggregates_within_bounds(spark, tables_root, folder):
    root = f"{tables_root}/{folder}"
    orders = latest_orders_pd(pq(root, "shop_orders"))
    live = orders[orders.order_status != "cancelled"].copy()
    live["ym"] = list(zip(pd.to_datetime(live.order_date).dt.year, pd.to_datetime(live.order_date).dt.month))
    exact = live.groupby("ym").customer_id.nunique().to_dict()
    for r in approx.monthly_buyers_approx(spark, root).collect():
        assert abs(r.buyers_approx - exact[(r.year, r.month)]) <= 0.05 * exact[(r.year, r.month)]

    lines = pq(root, "order_lines")
    lines["v"] = lines.quantity * lines.unit_price
    values = lines.groupby("order_id").v.sum(min_count=1).reset_index().merge(orders[["order_id", "order_source"]], on="order_id")
    for r in approx.order_value_quantiles_approx(spark, root).collect():
        vals = sorted(values[values.order_source == r.order_source].v.dropna())
        n = len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = sum(v <= got for v in vals)
            assert abs(rank - q * n) <= 0.01 * n + 1

    n = len(lines)
    counts = lines.product_id.value_counts()
    got = {r.product_id: r.lines_approx for r in approx.heavy_hitter_products_approx(spark, root).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)
