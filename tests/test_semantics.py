"""Operator semantics on small frames built in the test, including odd rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tillroll.functions.numeric import clip, safe_div
from tillroll.functions.text import distinct_join, title_key_py
from tillroll.operators.joins import DuplicateKeyError, checked_left_join, extra_key_rows
from tillroll.operators.ranking import flag_answer
from tillroll.operators.resolve import latest_orders, resolved_products, resolved_zip_areas
from tillroll.operators.timeseries import fill_forward_backward, trailing_stats
from tillroll.plans.forecast_features import lunar_new_year_effect, promo_calendar
from tillroll.plans.rollups import payments_by_order, returns_by_line, reviews_by_line


def d(s):
    return dt.date.fromisoformat(s)


def test_checked_join_rejects_repeated_right_key(spark):
    left = spark.createDataFrame([(1,), (2,)], "k long")
    right = spark.createDataFrame([(1, "a"), (1, "b")], "k long, v string")
    with pytest.raises(DuplicateKeyError):
        checked_left_join(left, right, ["k"])


def test_null_keys_match_only_when_null_safe(spark):
    left = spark.createDataFrame([(1,), (None,), (2,)], "k long")
    right = spark.createDataFrame([(1, "a"), (None, "n")], "k long, v string")
    plain = {r.k: r.v for r in checked_left_join(left, right, ["k"]).collect()}
    safe = {r.k: r.v for r in checked_left_join(left, right, ["k"], null_safe=True).collect()}
    assert plain == {1: "a", None: None, 2: None}
    assert safe == {1: "a", None: "n", 2: None}


def test_extra_key_rows_counts_nulls_as_equal(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k long")
    assert extra_key_rows(df, ["k"]).first()["extra"] == 3


def test_distinct_join_sorts_bytes_drops_nan_and_gives_empty(spark):
    df = spark.createDataFrame(
        [(1, "paypal"), (1, "Card"), (1, "nan"), (1, "paypal"), (1, None), (2, None), (3, "nan")], "k long, m string"
    )
    out = {r.k: r.m for r in df.groupBy("k").agg(distinct_join("m", exclude=("nan",)).alias("m")).collect()}
    assert out == {1: "Card, paypal", 2: "", 3: ""}


def test_payment_rollup_all_null_values(spark):
    df = spark.createDataFrame([(7, None, None, 3)], "order_id long, payment_method string, payment_value double, installments int")
    row = payments_by_order(df).first()
    assert row.total_payment == 0.0 and row.payments == 1 and row.payment_method == "" and row.max_installments == 3


def test_first_non_null_reason_by_return_id(spark):
    df = spark.createDataFrame(
        [
            ("r1", 1, 5, None, None, 1.0, 10.0),
            ("r2", 1, 5, d("2020-01-03"), "wrong_size", 2.0, 5.0),
            ("r3", 1, 5, d("2020-01-02"), "defective", None, 1.0),
        ],
        "return_id string, order_id long, product_id long, return_date date, return_reason string, "
        "return_quantity double, refund_amount double",
    )
    row = returns_by_line(df).first()
    assert row.return_reason == "wrong_size"
    assert row.return_date == d("2020-01-02")
    assert row.return_quantity == 3.0 and row.refund_amount == 16.0 and row.return_records == 3 and row.is_returned == 1


def test_review_rollup_first_date_and_titles(spark):
    df = spark.createDataFrame(
        [
            (10, 1, 5, 9, None, None, "Great", "t"),
            (11, 1, 5, 9, d("2020-02-02"), 4.0, "", "t"),
            (12, 1, 5, 9, d("2020-01-01"), 2.0, "great ", "t"),
        ],
        "review_id long, order_id long, product_id long, customer_id long, review_date date, rating double, "
        "review_title string, review_text string",
    )
    row = reviews_by_line(df).first()
    assert row.review_date == d("2020-02-02")
    assert row.rating == 3.0 and row.reviews == 3
    assert row.review_title == ", Great, great "


def test_latest_order_version_and_status(spark):
    ts = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    later = dt.datetime(2020, 1, 5, tzinfo=dt.timezone.utc)
    rows = [
        (1, d("2020-01-01"), 9, "01000", " Delivered ", "card", "web", "ads", later),
        (1, d("2020-01-01"), 9, "01000", "created", "card", "web", "ads", ts),
        (2, d("2020-01-02"), 8, None, "CANCELLED", None, "app", "seo", ts),
    ]
    df = spark.createDataFrame(
        rows,
        "order_id long, order_date date, customer_id long, zip string, order_status string, payment_method string, "
        "device_type string, order_source string, updated_at timestamp",
    )
    out = {r.order_id: r.order_status for r in latest_orders(df).collect()}
    assert out == {1: "delivered", 2: "cancelled"}


def test_product_and_zip_tie_rules(spark):
    products = spark.createDataFrame(
        [(1, "b", "GenZ", None, "S", 10.0, 5.0), (1, "a", "GenZ", "x", "S", 11.0, 1.0), (1, "c", "GenZ", "y", "S", 10.0, 5.0)],
        "product_id long, product_name string, category string, segment string, size string, price double, cogs double",
    )
    row = resolved_products(products).first()
    assert (row.product_name, row.price) == ("b", 10.0)
    zips = spark.createDataFrame([("01000", "Hue", "Central", "D2"), ("01000", "Hue", "Central", "D1")], "zip string, city string, region string, district string")
    assert resolved_zip_areas(zips).first().district == "D1"


def test_answer_flag_ties_and_nulls(spark):
    df = spark.createDataFrame([("b", 2.0), ("a", 2.0), ("c", None), ("d", 1.0)], "label string, m double")
    high = {r.label: r.is_answer for r in flag_answer(df, "m", "label").collect()}
    low = {r.label: r.is_answer for r in flag_answer(df, "m", "label", highest=False).collect()}
    assert high == {"a": True, "b": False, "c": False, "d": False}
    assert low == {"a": False, "b": False, "c": False, "d": True}
    empty = spark.createDataFrame([("x", None)], "label string, m double")
    assert [r.is_answer for r in flag_answer(empty, "m", "label").collect()] == [False]


def test_clip_and_safe_division(spark):
    df = spark.createDataFrame([(5.0, 0.0), (None, 2.0), (-1.0, 1.0)], "x double, y double")
    out = df.select(clip("x", 3.0, 1.0).alias("c"), clip("x", lo=0.0).alias("z"), safe_div("x", "y").alias("q")).collect()
    assert [r.c for r in out] == [1.0, None, 1.0]
    assert [r.z for r in out] == [5.0, None, 0.0]
    assert [r.q for r in out] == [None, None, -1.0]


def test_trailing_stats_edges(spark):
    df = spark.createDataFrame([(1, d("2020-01-0%d" % i), float(i)) for i in range(1, 5)], "k long, Date date, v double")
    out = df.select("Date", *trailing_stats("v", [2], ["k"], "Date", "r")).orderBy("Date").collect()
    assert out[0].r_mean_2 is None and out[0].r_std_2 == 0.0
    assert out[1].r_mean_2 == 1.0 and out[1].r_std_2 == 0.0
    assert out[2].r_mean_2 == 1.5 and math.isclose(out[2].r_std_2, math.sqrt(0.5))


def test_fill_forward_then_backward(spark):
    df = spark.createDataFrame(
        [(1, d("2020-01-01"), None), (1, d("2020-01-02"), 2.0), (1, d("2020-01-03"), None), (1, d("2020-01-04"), 4.0)],
        "k long, Date date, v double",
    )
    out = [r.f for r in df.select("Date", fill_forward_backward("v", ["k"], "Date").alias("f")).orderBy("Date").collect()]
    assert out == [2.0, 2.0, 2.0, 4.0]


def _promotions(spark, rows):
    return spark.createDataFrame(
        [(f"P{i}", name, "percentage", disc, d(s), d(e), None, "email", False, None) for i, (name, s, e, disc) in enumerate(rows)],
        "promo_id string, promo_name string, promo_type string, discount_value double, start_date date, end_date date, "
        "applicable_category string, promo_channel string, stackable boolean, min_order_value double",
    )


def test_promo_calendar_wraps_year_end_and_skips_odd_only_in_even_years(spark):
    promos = _promotions(
        spark,
        [
            ("Year-End Sale 2018", "2018-12-20", "2019-01-05", 20.0),
            ("Urban Blowout 2019", "2019-07-01", "2019-07-03", 50.0),
            ("Leap Day 2016", "2016-02-29", "2016-02-29", 5.0),
            ("Spring Sale 2015", "2015-03-01", "2015-03-05", 10.0),
            ("Spring Sale 2019", "2019-03-10", "2019-03-12", 12.0),
        ],
    )
    days = ["2019-12-19", "2019-12-25", "2020-01-05", "2020-01-06", "2021-07-02", "2022-07-02", "2020-02-29",
            "2019-03-03", "2019-03-11"]
    dates = spark.createDataFrame([(d(x),) for x in days], "Date date")
    got = {r.Date.isoformat(): (r.promo, r.discount) for r in promo_calendar(dates, promos).collect()}
    assert got == {
        "2019-12-19": (0, 0.0),
        "2019-12-25": (1, 20.0),
        "2020-01-05": (1, 20.0),
        "2020-01-06": (0, 0.0),
        "2021-07-02": (1, 50.0),
        "2022-07-02": (0, 0.0),
        "2020-02-29": (1, 5.0),
        "2019-03-03": (0, 0.0),
        "2019-03-11": (1, 12.0),
    }


def test_trailing_space_makes_its_own_template(spark):
    promos = _promotions(spark, [("Flash 2019", "2019-05-01", "2019-05-02", 5.0), ("Flash  2020", "2020-05-02", "2020-05-03", 7.0)])
    dates = spark.createDataFrame([(d("2021-05-02"),)], "Date date")
    row = promo_calendar(dates, promos).first()
    assert (row.promo, row.discount) == (2, 12.0)


def test_lunar_new_year_run_up(spark):
    days = ["2020-01-25", "2020-02-01", "2020-02-02", "2020-01-24", "2020-01-23", "2019-12-27", "2019-12-26"]
    dates = spark.createDataFrame([(d(x),) for x in days], "Date date")
    got = {r.Date.isoformat(): (r.is_tet, r.pre_tet) for r in lunar_new_year_effect(spark, dates).collect()}
    assert got["2020-01-25"] == (1, 0.0) and got["2020-02-01"] == (1, 0.0) and got["2020-02-02"] == (0, 0.0)
    assert math.isclose(got["2020-01-24"][1], math.exp(-0.1))
    assert math.isclose(got["2020-01-23"][1], math.exp(-0.2))
    assert math.isclose(got["2019-12-27"][1], math.exp(-2.9))
    assert got["2019-12-26"] == (0, 0.0)


def test_title_key_rules():
    decomposed = "tre\u0300s bien"
    assert title_key_py("  Très   Bien ") == title_key_py(decomposed)
    assert title_key_py("tres bien") != title_key_py(decomposed)
    assert title_key_py("   ") is None and title_key_py(None) is None


def test_round_half_away_from_zero(spark):
    row = spark.range(1).select(F.round(F.lit(0.125), 2).alias("a"), F.round(F.lit(-2.5), 0).alias("b")).first()
    assert (row.a, row.b) == (0.13, -3.0)


def test_grain_safe_sum_counts_each_order_once(spark):
    from tillroll.operators.grain import GrainConflictError, assert_constant_within, grain_safe_sum

    # order 1 has three lines repeating its order-level payment; order 3 has a NULL payment
    rows = [
        ("north", 1, 10.0),
        ("north", 1, 10.0),
        ("north", 1, 10.0),
        ("north", 2, 5.0),
        ("south", 3, None),
        ("south", 4, 7.5),
        (None, 5, 1.0),
    ]
    df = spark.createDataFrame(rows, "region string, order_id long, total_payment double")
    got = {r["region"]: r["paid"] for r in grain_safe_sum(df, "total_payment", ["order_id"], ["region"], "paid").collect()}
    assert got == {"north": 15.0, "south": 7.5, None: 1.0}
    overall = grain_safe_sum(df, "total_payment", ["order_id"]).collect()
    assert overall[0]["total_payment_sum"] == 23.5
    assert_constant_within(df, "total_payment", ["order_id"])
    bad = df.union(spark.createDataFrame([("north", 2, 6.0)], df.schema))
    with pytest.raises(GrainConflictError):
        assert_constant_within(bad, "total_payment", ["order_id"])


def test_promotion_uplift_skips_other_campaigns_and_matches_weekdays(spark):
    from tillroll.plans.campaigns import uplift_by_store, uplift_by_template

    # Made-up campaigns: "Deep Deal" sits inside the look-back of "Flash Sale";
    # the third one ends before it starts and so has no days.
    schema = (
        "promo_id string, promo_name string, promo_type string, discount_value double, start_date date, "
        "end_date date, applicable_category string, promo_channel string, stackable boolean, min_order_value double"
    )
    promos = spark.createDataFrame(
        [
            ("F1", "Flash Sale 2022", "percentage", 10.0, d("2022-03-10"), d("2022-03-12"), None, "online", False, None),
            ("D1", "Deep Deal 2022", "fixed", 30.0, d("2022-02-20"), d("2022-02-22"), None, "online", False, None),
            ("X1", "Broken 2022", "fixed", 5.0, d("2022-05-10"), d("2022-05-01"), None, "online", False, None),
        ],
        schema,
    )
    days = [d("2022-01-01") + dt.timedelta(days=i) for i in range(150)]

    def revenue(day):
        if d("2022-02-20") <= day <= d("2022-02-22"):
            return 1000.0
        if day == d("2022-03-11"):
            return None
        if d("2022-03-10") <= day <= d("2022-03-12"):
            return 150.0
        return 100.0 + (50.0 if day.weekday() == 6 else 0.0)

    series = spark.createDataFrame([(1, day, revenue(day), 1.0) for day in days], "store_id long, Date date, Revenue double, COGS double")
    by_store = {r.promo_id: r for r in uplift_by_store(series, promos).collect()}
    assert set(by_store) == {"F1", "D1"}
    assert (by_store["F1"].days, by_store["F1"].promo_revenue, by_store["F1"].expected_revenue) == (2, 300.0, 200.0)
    # 2022-02-20 is a Sunday: its comparable Sundays carry the weekend premium.
    assert (by_store["D1"].days, by_store["D1"].promo_revenue, by_store["D1"].expected_revenue) == (3, 3000.0, 350.0)
    out = {r.template: r for r in uplift_by_template(uplift_by_store(series, promos)).collect()}
    assert out["Flash Sale"].uplift_pct == pytest.approx(50.0)
    assert out["Deep Deal"].uplift_pct == pytest.approx(100.0 * (3000.0 / 350.0 - 1))
    assert (out["Flash Sale"].promotions, out["Flash Sale"].stores, out["Flash Sale"].avg_discount) == (1, 1, 10.0)


def test_customer_history_versions(spark):
    from tillroll.plans.customer_history import customer_history

    # Made-up customers, orders and zips.  Customer 1 signs up in A, orders
    # twice on one day (the latest order version that day, zip B, wins over
    # zip C), orders to B again, has an order with no zip, then goes back to
    # A.  Customer 2 orders on the
    # sign-up day to another zip, which outranks the sign-up zip.  Customer 3
    # has no sign-up zip and orders to a zip with no geography.
    customers = spark.createDataFrame(
        [(1, "A", d("2020-01-01")), (2, "A", d("2020-03-01")), (3, None, d("2020-01-01"))],
        "customer_id long, zip string, signup_date date",
    )
    ts = dt.datetime
    orders = spark.createDataFrame(
        [
            (10, d("2020-02-01"), 1, "C", "delivered", ts(2020, 2, 1, 9)),
            (10, d("2020-02-01"), 1, "B", "delivered", ts(2020, 2, 1, 10)),
            (11, d("2020-02-01"), 1, "C", "delivered", ts(2020, 2, 1, 8)),
            (12, d("2020-02-05"), 1, "B", "delivered", ts(2020, 2, 5, 8)),
            (13, d("2020-02-09"), 1, None, "delivered", ts(2020, 2, 9, 8)),
            (14, d("2020-03-01"), 1, "A", "delivered", ts(2020, 3, 1, 8)),
            (15, d("2020-03-01"), 2, "B", "delivered", ts(2020, 3, 1, 8)),
            (16, d("2020-04-01"), 3, "Z", "delivered", ts(2020, 4, 1, 8)),
        ],
        "order_id long, order_date date, customer_id long, zip string, order_status string, updated_at timestamp",
    )
    for c in ("payment_method", "device_type", "order_source"):
        orders = orders.withColumn(c, F.lit("x"))
    zips = spark.createDataFrame([("A", "ca", "ra", "da"), ("B", "cb", "rb", "db")], "zip string, city string, region string, district string")
    got = sorted(tuple(r) for r in customer_history(customers, orders, zips).collect())
    assert got == [
        (1, 1, "A", "ca", "ra", "da", d("2020-01-01"), d("2020-01-31"), False),
        (1, 2, "B", "cb", "rb", "db", d("2020-02-01"), d("2020-02-29"), False),
        (1, 3, "A", "ca", "ra", "da", d("2020-03-01"), None, True),
        (2, 1, "B", "cb", "rb", "db", d("2020-03-01"), None, True),
        (3, 1, "Z", None, None, None, d("2020-04-01"), None, True),
    ]


def test_cohort_retention_counts_customer_months(spark, tmp_path):
    from tillroll.plans.questions import customer_cohort_retention

    # Made-up shop: customer 1 signs up in January and orders twice in
    # January, once in March and once (cancelled) in April; customer 2 signs
    # up in January and ordered in December before; customer 3 signs up in
    # February and never orders; the guest id 9 is not a registered customer.
    spark.createDataFrame(
        [(1, "z", "f", "a", "web", d("2021-01-15")), (2, "z", "f", "a", "web", d("2021-01-20")), (3, "z", "f", "a", "web", d("2021-02-02"))],
        "customer_id long, zip string, gender string, age_group string, acquisition_channel string, signup_date date",
    ).write.parquet(str(tmp_path / "customers.parquet"))
    ts = dt.datetime(2021, 6, 1)
    rows = [
        (10, d("2021-01-16"), 1, "delivered"),
        (11, d("2021-01-30"), 1, " Delivered "),
        (12, d("2021-03-02"), 1, "shipped"),
        (13, d("2021-04-02"), 1, "cancelled"),
        (14, d("2020-12-30"), 2, "delivered"),
        (15, d("2021-01-05"), 9, "delivered"),
    ]
    spark.createDataFrame(
        [(o, day, c, "z", st, "card", "web", "app", ts) for o, day, c, st in rows],
        "order_id long, order_date date, customer_id long, zip string, order_status string, payment_method string, "
        "device_type string, order_source string, updated_at timestamp",
    ).write.parquet(str(tmp_path / "shop_orders.parquet"))
    got = sorted(tuple(r) for r in customer_cohort_retention(spark, str(tmp_path)).collect())
    january = [(d("2021-01-01"), k, 2, n, 50.0 * n) for k, n in enumerate((1, 0, 1))]
    assert got == january + [(d("2021-02-01"), k, 1, 0, 0.0) for k in range(2)]


def test_promoted_line_return_rate_counts_lines_once(spark, tmp_path):
    from tillroll.plans.questions import promoted_line_return_rate

    # Made-up lines: line (1, 100) has two return records and counts once;
    # product 300 is not in the catalogue and lands in the NULL category.
    spark.createDataFrame(
        [(100, "Tee", "Casual", "Basic", "M", 10.0, 5.0), (200, "Coat", "Formal", "Premium", "L", 90.0, 40.0)],
        "product_id long, product_name string, category string, segment string, size string, price double, cogs double",
    ).write.parquet(str(tmp_path / "products.parquet"))
    spark.createDataFrame(
        [(1, 100, 1, 10.0, 0.0, "P1", None), (2, 100, 1, 10.0, 0.0, None, None), (3, 200, 1, 90.0, 0.0, None, None), (4, 300, 1, 5.0, 0.0, None, None)],
        "order_id long, product_id long, quantity long, unit_price double, discount_amount double, promo_id string, promo_id_2 string",
    ).write.parquet(str(tmp_path / "order_lines.parquet"))
    spark.createDataFrame(
        [(1, 1, 100, d("2021-01-05"), "size", 1, 10.0), (2, 1, 100, d("2021-01-06"), "size", 1, 10.0), (3, 3, 200, d("2021-01-07"), None, 1, 90.0)],
        "return_id long, order_id long, product_id long, return_date date, return_reason string, return_quantity long, refund_amount double",
    ).write.parquet(str(tmp_path / "product_returns.parquet"))
    got = sorted((tuple(r) for r in promoted_line_return_rate(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted(
        [("Casual", True, 1, 1, 100.0), ("Casual", False, 1, 0, 0.0), ("Formal", False, 1, 1, 100.0), (None, False, 1, 0, 0.0)], key=str
    )


def test_fact_takes_the_return_date_of_the_first_dated_return(spark):
    from tillroll.plans.rollups import returns_by_line

    # Made-up returns: the record with the smaller id was made later, one before it has no date.
    rows = [("R0", 1, 7, None, "size"), ("R1", 1, 7, d("2021-03-09"), None), ("R2", 1, 7, d("2021-03-01"), "colour")]
    returns = spark.createDataFrame(
        [(*r, 1.0, 5.0) for r in rows],
        "return_id string, order_id long, product_id long, return_date date, return_reason string, return_quantity double, refund_amount double",
    )
    line = returns_by_line(returns).first()
    assert (line.return_date, line.first_return_date, line.return_reason) == (d("2021-03-01"), d("2021-03-09"), "size")


def test_a_dominant_month_is_written_by_several_tasks(spark, tmp_path):
    from tillroll.sources.sinks import write_table

    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(0, 300_000, numPartitions=8).selectExpr("id", "uuid() as note", "if(id % 100 = 0, 1, 2) as month")
        write_table(rows, str(tmp_path / "t"), ["month"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((tmp_path / "t" / "month=2").glob("*.parquet"))) > 3
    assert spark.read.parquet(str(tmp_path / "t")).count() == 300_000
