"""Forecast laws: horizon rows, non-negative money, cost inside the margin bounds."""

import csv
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll.plans import forecast as f
from tillroll.plans import forecast_features as ff
from tests.compare import assert_same_rows

FAST = f.ModelConfig(max_rounds=5)


@pytest.fixture(scope="module")
def learned(spark, sf001):
    return f.revenue_cost_forecast(spark, sf001, model_cfg=FAST).cache()


def test_learned_forecast_laws(spark, sf001, learned):
    rows = learned.join(f.margin_bounds(spark, sf001), ["store_id"], "left").where(F.month("Date") == F.col("month"))
    bad = rows.where(
        (F.col("Revenue") < 0)
        | (F.col("COGS") < 0)
        | (F.col("COGS") > F.col("hi") * F.col("Revenue") + 0.01)
        | (F.col("COGS") < F.col("lo") * F.col("Revenue") - 0.01)
        | F.col("Revenue").isNull()
    )
    assert bad.count() == 0
    stores = learned.select("store_id").distinct().count()
    assert learned.count() == 548 * stores
    span = learned.agg(F.min("Date").alias("a"), F.max("Date").alias("b")).first()
    assert (span.a.isoformat(), span.b.isoformat()) == ("2023-01-01", "2024-07-01")


def test_zero_predictions_give_the_seasonal_baseline(spark, sf001):
    prepared = ff.prepare(ff.store_series(spark, sf001))
    mean_ratio = prepared.residual.groupBy("store_id").agg(F.avg("cogs_ratio").alias("pred_ratio"))
    horizon = (
        prepared.dense.where("is_horizon").select("store_id", "Date")
        .join(prepared.expected, ["store_id", "Date"])
        .join(mean_ratio, "store_id")
        .withColumn("pred_log_rev", F.lit(0.0))
        .withColumn("pred_log_cogs", F.lit(0.0))
    )
    assert_same_rows(f.finish_forecast(horizon, prepared.bounds), f.seasonal_baseline_forecast(spark, sf001).toPandas())


def test_company_forecast_one_series(spark, sf001):
    out = f.company_revenue_forecast(spark, sf001, model_cfg=FAST)
    assert out.columns == ["Date", "Revenue", "COGS"]
    assert out.count() == 548 and out.where("Revenue < 0 or COGS < 0").count() == 0


def test_forecast_csv_sorted_with_iso_dates(spark, learned):
    path = os.path.join(tempfile.mkdtemp(prefix="tillroll-test-", dir="/tmp"), "forecast")
    f.write_forecast_csv(learned, path)
    rows = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(part) as fh:
            rows.extend(csv.DictReader(fh))
    keys = [(int(r["store_id"]), r["Date"]) for r in rows]
    assert keys == sorted(keys) and len(rows) == learned.count()
    assert all(len(r["Date"]) == 10 and r["Date"][4] == "-" for r in rows)


def test_forecast_csv_of_chosen_dates(spark, learned, tmp_path):
    days = spark.sql("select date'2023-02-03' as Date union all select date'2024-01-01' union all select date'2030-01-01'")
    f.write_forecast_csv(learned, str(tmp_path / "days"), days)
    written = spark.read.csv(str(tmp_path / "days"), header=True)
    assert {r[0] for r in written.select("Date").distinct().collect()} == {"2023-02-03", "2024-01-01"}
    assert written.count() == 2 * learned.select("store_id").distinct().count()


def test_saved_forecast_gives_each_date_the_same_values(spark, sf0001, tmp_path):
    series = ff.company_series(spark, sf0001)
    promotions = spark.read.parquet(os.path.join(sf0001, "promotions.parquet"))
    fitted = f.fit_forecast(spark, series, promotions, ff.prepare(series), model_cfg=FAST)
    whole = {r.Date: r for r in fitted.forecast().collect()}
    assert len(whole) == 548
    fitted.save(str(tmp_path / "model"))
    saved = f.FittedForecast.load(spark, str(tmp_path / "model"))
    wanted = spark.sql("select explode(array(date'2023-02-03', date'2023-02-03', date'2024-06-30', date'2030-01-01', null)) as Date")
    few = saved.forecast(wanted).collect()
    assert sorted(r.Date.isoformat() for r in few) == ["2023-02-03", "2024-06-30"]
    assert all(r == whole[r.Date] for r in few)

    days = ff.campaign_dates(ff.horizon_dates(spark), promotions)
    per_day = {r.Date: r.promo for r in ff.promo_calendar(ff.horizon_dates(spark), promotions).collect()}
    campaigns = {}
    for template, day in days.collect():
        per_day[day] -= 1
        campaigns.setdefault((template, day.year), []).append(whole[day])
    assert set(per_day.values()) == {0}
    got = f.campaign_forecast(days, saved.forecast(days)).collect()
    assert {(r.template, r.year) for r in got} == set(campaigns) and len(got) == len(campaigns)
    for r in got:
        rows = campaigns[r.template, r.year]
        assert r.days == len(rows)
        assert r.revenue == pytest.approx(sum(x.Revenue for x in rows))
        assert r.cogs == pytest.approx(sum(x.COGS for x in rows))
        assert r.margin_pct == pytest.approx(100 * (r.revenue - r.cogs) / r.revenue)


def test_diagnostics_train_share_matches_inverted_days(spark, sf001, learned):
    dense = ff.densify(ff.store_series(spark, sf001))
    diag = {r.store_id: r for r in f.diagnostics(dense, learned).collect()}
    inverted = {r.store_id: r.inverted_share for r in f.inverted_margin_days(spark, sf001).collect()}
    assert {k: v.train_inverted_share for k, v in diag.items()} == inverted
    for r in diag.values():
        assert abs(r.share_gap - abs(r.forecast_inverted_share - r.train_inverted_share)) < 1e-12


def test_backtest_config_moves_the_cut_back():
    cfg = f.backtest_config(ff.DEFAULT, 12)
    assert (cfg.train_end, cfg.horizon_start, cfg.horizon_end) == ("2021-12-31", "2022-01-01", "2022-12-31")
    assert cfg.growth_year1 == ff.DEFAULT.growth_year1
    half = f.backtest_config(ff.DEFAULT, 6)
    assert (half.train_end, half.horizon_start, half.horizon_end) == ("2022-06-30", "2022-07-01", "2022-12-31")
    odd = f.backtest_config(ff.ForecastConfig(train_end="2020-03-15"), 2)
    assert (odd.train_end, odd.horizon_start, odd.horizon_end) == ("2019-12-31", "2020-01-01", "2020-03-15")
    with pytest.raises(ValueError):
        f.backtest_config(ff.DEFAULT, 0)


def test_backtest_errors_by_brute_force(spark):
    import pandas as pd

    # Made-up figures: a store with a NULL actual cost, a day missing from the
    # baseline, a store whose baseline is exact (zero baseline error).
    actual = [(1, "2022-01-01", 100.0, 80.0), (1, "2022-01-02", 50.0, None), (1, "2022-01-03", 0.0, 5.0), (2, "2022-01-01", 10.0, 9.0)]
    model = [(1, "2022-01-01", 110.0, 70.0), (1, "2022-01-02", 40.0, 30.0), (1, "2022-01-03", 5.0, 5.0), (2, "2022-01-01", 12.0, 8.0)]
    base = [(1, "2022-01-01", 90.0, 90.0), (1, "2022-01-03", 1.0, 1.0), (2, "2022-01-01", 10.0, 9.0)]
    schema = "store_id bigint, Date string, Revenue double, COGS double"

    def frame(data):
        return spark.createDataFrame(data, schema).withColumn("Date", F.to_date("Date"))

    got = {r.store_id: r for r in f.backtest_errors(frame(actual), frame(model), frame(base)).collect()}
    cols = ["store_id", "Date", "Revenue", "COGS"]
    a, m, b = (pd.DataFrame(x, columns=cols) for x in (actual, model, base))
    rows = a.merge(m, on=["store_id", "Date"], how="left", suffixes=("", "_m")).merge(
        b.rename(columns={"Revenue": "Revenue_b", "COGS": "COGS_b"}), on=["store_id", "Date"], how="left"
    )
    for store, g in rows.groupby("store_id"):
        r = got[store]
        rev_err = (g.Revenue_m - g.Revenue).abs()
        wape = rev_err.sum() / g.Revenue.abs().sum()
        base_wape = (g.Revenue_b - g.Revenue).abs().sum() / g.Revenue.abs().sum()
        known = g[g.COGS.notna()]
        cogs_wape = (known.COGS_m - known.COGS).abs().sum() / known.COGS.abs().sum()
        base_cogs_wape = (known.COGS_b - known.COGS).abs().sum() / known.COGS.abs().sum()
        assert r.holdout_days == len(g)
        assert r.revenue_mae == pytest.approx(rev_err.mean())
        assert r.revenue_wape == pytest.approx(wape)
        assert r.baseline_revenue_wape == pytest.approx(base_wape)
        assert r.revenue_bias == pytest.approx((g.Revenue_m - g.Revenue).sum() / g.Revenue.sum())
        assert r.cogs_mae == pytest.approx((known.COGS_m - known.COGS).abs().mean())
        assert r.cogs_wape == pytest.approx(cogs_wape)
        if base_wape == 0:
            assert r.revenue_skill is None
        else:
            assert r.revenue_skill == pytest.approx(1 - wape / base_wape)
        if base_cogs_wape == 0:
            assert r.cogs_skill is None
        else:
            assert r.cogs_skill == pytest.approx(1 - cogs_wape / base_cogs_wape)


def test_backtest_sees_no_held_out_value(spark, sf0001):
    """Scaling the held-out actuals changes the actual figures, not the forecast."""
    series = ff.store_series(spark, sf0001)
    promotions = spark.read.parquet(os.path.join(sf0001, "promotions.parquet"))
    cut = F.lit(f.backtest_config(ff.DEFAULT, 12).train_end).cast("date")
    scaled = series.select(
        "store_id",
        "Date",
        F.when(F.col("Date") > cut, F.col("Revenue") * 10).otherwise(F.col("Revenue")).alias("Revenue"),
        F.when(F.col("Date") > cut, F.col("COGS") * 10).otherwise(F.col("COGS")).alias("COGS"),
    )
    plain = {r.store_id: r for r in f.backtest(spark, series, promotions, model_cfg=FAST).collect()}
    moved = {r.store_id: r for r in f.backtest(spark, scaled, promotions, model_cfg=FAST).collect()}
    assert plain and set(plain) == set(moved)
    for store, r in plain.items():
        assert moved[store].forecast_revenue == pytest.approx(r.forecast_revenue, rel=1e-9)
        assert moved[store].actual_revenue == pytest.approx(10 * r.actual_revenue, rel=1e-9)
        assert r.holdout_days > 0 and r.revenue_wape >= 0
