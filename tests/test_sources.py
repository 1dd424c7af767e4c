"""CSV extracts, input validation and the written star schema."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tillroll.plans import forecast as f
from tillroll.plans import star
from tillroll.sources import csv_extracts, tables, validation


def test_csv_copy_gives_the_same_dimension(spark, sf0001, tmp_path):
    names = ("customers", "zip_areas", "product_reviews", "shop_orders")
    whole = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    for name in names:
        tables.read_table(spark, sf0001, name).write.options(**whole).csv(f"{tmp_path}/csv/{name}.csv")
    csv_extracts.import_csv(spark, f"{tmp_path}/csv", f"{tmp_path}/raw", names)
    copy = star.dim_customers_build(spark, f"{tmp_path}/raw")
    assert copy.where(F.col("zip").startswith("0")).count() > 0
    assert_same_rows(copy, star.dim_customers_build(spark, sf0001).toPandas())
    for name in ("product_reviews", "shop_orders"):
        given, read = (tables.read_table(spark, root, name) for root in (sf0001, f"{tmp_path}/raw"))
        assert given.count() == read.count()
        given = given.replace("", None)  # an empty field is a missing value
        assert given.exceptAll(read.select(given.columns)).count() == 0


def test_csv_with_another_header_or_type_fails(spark, tmp_path):
    for name, text in (("zip_areas", "zip,region,city,district\n00123,a,b,c\n"), ("payments", "order_id,payment_method,payment_value,installments\n1,card,much,1\n")):
        (tmp_path / f"{name}.csv").write_text(text)
        with pytest.raises(Exception, match="(?i)header|malformed"):
            csv_extracts.read_csv(spark, str(tmp_path), name).collect()


def test_every_text_survives_and_missing_values_are_null(spark, tmp_path):
    # Made-up postal codes and reviews with everything that CSV files quote or escape.
    texts = ["007", " x ", 'a "b", c', "back\\slash\\", "two\nlines\r\nhere", "é\U0001f600", '"', "NAN", "N/A ", ",", "'"]
    rows = [(t, t, None, "nan") for t in texts] + [(t, "x", "y", "z") for t in csv_extracts.MISSING]
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    lines = ["zip,city,region,district", *(",".join(map(quoted, row)) for row in rows)]
    (tmp_path / "zip_areas.csv").write_text("\n".join(lines) + "\n", newline="")
    (tmp_path / "payments.csv").write_text("order_id,payment_method,payment_value,installments\n1,card,nan,N/A\n2,null,1.5,3\n")
    loaded = csv_extracts.read_csv(spark, str(tmp_path), "zip_areas")
    assert sorted(map(repr, map(tuple, loaded.collect()))) == sorted(map(repr, [(t, t, None, None) for t in texts] + [(None, "x", "y", "z")] * len(csv_extracts.MISSING)))
    assert [tuple(r) for r in csv_extracts.read_csv(spark, str(tmp_path), "payments").collect()] == [(1, "card", None, None), (2, None, 1.5, 3)]
    about = {r["column_name"]: tuple(r)[2:] for r in csv_extracts.profile(loaded, "zip_areas").collect()}
    assert about["zip"] == (len(rows), len(csv_extracts.MISSING), len(texts), sum(map(len, texts)), None, None)
    assert about["district"] == (len(rows), len(texts), 1, len(csv_extracts.MISSING), None, None)
    empty = {r["column_name"]: tuple(r)[2:] for r in csv_extracts.profile(csv_extracts.read_csv(spark, str(tmp_path), "payments").where("false"), "payments").collect()}
    assert empty["payment_method"] == (0, 0, 0, 0, None, None) and empty["order_id"] == (0, 0, 0, None, None, None)


def test_build_writes_outputs_and_audits(spark, sf0001, tmp_path):
    report = star.build_star_schema(spark, sf0001, str(tmp_path))
    assert_same_rows(report.drop("size_bytes"), duck(sf0001, star.STAR_SCHEMA_BUILD_REPORT_SQL))
    assert report.where("size_bytes > 0").count() == len(star.STAR_OUTPUTS)
    counts = {r["table_name"]: r["output_rows"] for r in report.collect()}
    assert counts["fact_transactions"] == tables.read_table(spark, sf0001, "order_lines").count()
    assert counts["dim_customers"] == tables.read_table(spark, sf0001, "customers").select("customer_id").distinct().count()
    audit = lambda name: spark.read.parquet(f"{tmp_path}/audits/{name}")
    assert {r["result_rows"] for r in audit("joins").collect()} == {counts["fact_transactions"]}
    assert_same_rows(audit("joins"), star.fact_join_audit(spark, sf0001).toPandas())
    assert audit("repeated_keys").count() == len(star.RAW_KEYS)
    known = tables.read_table(spark, sf0001, "zip_areas").select("zip").distinct()
    lost = tables.read_table(spark, sf0001, "customers").join(known, "zip", "left_anti")
    assert audit("unmatched_customers").count() == lost.count() > 0


def test_quarantine_keeps_failing_rows_and_cleans_payments(spark, sf0001, tmp_path):
    validation.quarantine(spark, sf0001, str(tmp_path))
    for rule in validation.raw_input_validation(spark, sf0001).collect():
        folder = f"{tmp_path}/quarantine/{rule['table_name']}/rule={rule['rule']}"
        assert os.path.isdir(folder)
        assert spark.read.parquet(folder).count() == rule["bad_rows"]
    clean = spark.read.parquet(f"{tmp_path}/clean/payments")
    assert clean.count() == tables.read_table(spark, sf0001, "payments").count()
    made_up = spark.createDataFrame([("nan",), ("card",), (None,), ("N/A",)], "payment_method string")
    assert [r[0] for r in validation.clean_payments(made_up).collect()] == [None, "card", None, None]


def test_feature_table_holds_every_store_day_once(spark, sf0001):
    table = f.forecast_feature_table(spark, sf0001).cache()
    dense = f.revenue_densify(spark, sf0001)
    assert table.count() == dense.count() == table.select("store_id", "Date").distinct().count()
    days = table.where("is_train = false").agg(*(F.count(c) for c in ("log_rev_ratio", "log_cogs_ratio", "cogs_ratio"))).first()
    assert tuple(days) == (0, 0, 0)
    day = table.where(F.col("Date") == dt.date(2022, 1, 1)).first()
    assert (day["month"], day["day"], day["dayofyear"], day["weekofyear"], day["is_weekend"], day["is_holiday"]) == (1, 1, 1, 52, 1, 1)
    promo = f.promo_calendar(spark, sf0001).select("Date", "promo", "discount")
    assert table.select("Date", "promo", "discount").distinct().exceptAll(promo).count() == 0
