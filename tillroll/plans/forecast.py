"""Daily revenue and cost forecast per store, and for the company as one series.

The forecast is trend times seasonality, corrected by a learned residual:
boosted-tree ensembles predict the log ratio of actual to expected revenue
and cost from calendar, holiday and promotion features, and a third model
predicts the cost share of revenue.  Cost is finally held inside per-month
margin bounds learned from the training days.

The models are fitted once over all stores (store_id is a feature and the
log-ratio targets are scale-free), so the fit is one distributed Spark ML
job whatever the number of stores, not a driver loop of per-store fits.
The seven fits are submitted a few at a time from a thread pool, as Spark
ML's tuners do, so small fits share the cluster instead of queueing.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import reduce
from multiprocessing.pool import ThreadPool
from operator import add

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numeric import clip, money_sum, safe_div
from tillroll.plans import forecast_features as ff
from tillroll.plans.forecast_features import DEFAULT, KEY, ForecastConfig
from tillroll.session import materialize
from tillroll.sources.sinks import write_sorted_csv
from tillroll.sources.tables import read_table

# ------------------------------------------------------- feature-level jobs


def _prepared(spark, root, cfg=DEFAULT):
    return ff.prepare(ff.store_series(spark, root), cfg)


def revenue_densify(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Each store's revenue and cost on a dense daily calendar to the horizon end."""
    return ff.densify(ff.store_series(spark, root), cfg)


def calendar_features(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Calendar features from the first revenue day to the horizon end."""
    return ff.calendar_features(ff.calendar_dates(read_table(spark, root, "daily_revenue"), cfg))


def lunar_new_year_effect(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Lunar new year holiday days and the decaying run-up before them."""
    return ff.lunar_new_year_effect(spark, ff.calendar_dates(read_table(spark, root, "daily_revenue"), cfg))


def promo_calendar(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Recurring promotions active per day and the sum of their discount values."""
    dates = ff.calendar_dates(read_table(spark, root, "daily_revenue"), cfg)
    return ff.promo_calendar(dates, read_table(spark, root, "promotions"))


def trend_scale(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per store, year and month trend scale of revenue and cost."""
    return _prepared(spark, root, cfg).trend


def seasonal_month_dow(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per store seasonal level by month and weekday."""
    p = _prepared(spark, root, cfg)
    return ff.seasonal_month_dow(p.dense, p.trend)


def seasonal_day_of_year(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per store smoothed seasonal level by day of year."""
    p = _prepared(spark, root, cfg)
    return ff.seasonal_day_of_year(p.dense, p.trend)


def expected_values(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per store-day expected revenue and cost from seasonality and trend."""
    return _prepared(spark, root, cfg).expected


def residual_target(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Log ratio of actual to expected revenue and cost on training days."""
    return _prepared(spark, root, cfg).residual


def lag_features(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Revenue and cost 7, 14, 28 and 364 days earlier."""
    return ff.lag_features(ff.densify(ff.store_series(spark, root), cfg))


def rolling_features(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Trailing mean and deviation of revenue over 7, 14 and 30 prior days."""
    return ff.rolling_features(ff.densify(ff.store_series(spark, root), cfg))


def margin_bounds(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per store and calendar month, the 2nd and 98th percentile of cost over revenue."""
    return _prepared(spark, root, cfg).bounds


def inverted_margin_days(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per store share of training days with cost at or above revenue."""
    return ff.inverted_margin_days(ff.densify(ff.store_series(spark, root), cfg))


def forecast_feature_table(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per store-day model input table with targets and split flags."""
    series = ff.store_series(spark, root)
    prepared = ff.prepare(series, cfg)
    return ff.feature_table(spark, series, read_table(spark, root, "promotions"), prepared, cfg)


# -------------------------------------------------------------- forecasting


def finish_forecast(
    horizon: DataFrame,
    bounds: DataFrame,
    cfg: ForecastConfig = DEFAULT,
) -> DataFrame:
    """Back-transform predictions to money and hold cost inside the margin bounds.

    ``horizon`` holds per store-day: expected_revenue, expected_cogs and the
    predicted log_rev, log_cogs and ratio.  Revenue = max(0, expected *
    exp(log_rev)); cost blends the cost model with revenue times the clipped
    ratio, then is clipped to [lo, hi] * Revenue of the date's month.
    """
    lo_r, hi_r = cfg.ratio_clip
    a = cfg.cost_blend
    revenue = clip(F.col("expected_revenue") * F.exp("pred_log_rev"), lo=0.0)
    cost_ind = clip(F.col("expected_cogs") * F.exp("pred_log_cogs"), lo=0.0)
    staged = horizon.withColumn("Revenue_raw", revenue).withColumn("c_ind", cost_ind)
    staged = staged.withColumn(
        "COGS_raw", a * F.col("c_ind") + (1 - a) * F.col("Revenue_raw") * clip("pred_ratio", lo_r, hi_r)
    )
    joined = staged.withColumn("month", F.month("Date")).join(bounds, [KEY, "month"], "left")
    bounded = clip("COGS_raw", F.col("lo") * F.col("Revenue_raw"), F.col("hi") * F.col("Revenue_raw"))
    return joined.select(
        KEY,
        "Date",
        F.round(F.col("Revenue_raw"), 2).alias("Revenue"),
        F.round(clip(bounded, lo=0.0), 2).alias("COGS"),
    )


def _horizon_expected(prepared: ff.SeriesModel) -> DataFrame:
    return prepared.dense.where(F.col("is_horizon")).select(KEY, "Date").join(prepared.expected, [KEY, "Date"], "left")


def baseline_forecast(prepared: ff.SeriesModel, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Trend and seasonality alone: residuals zero, cost share = store's training mean."""
    mean_ratio = prepared.residual.groupBy(KEY).agg(F.avg("cogs_ratio").alias("pred_ratio"))
    horizon = _horizon_expected(prepared).join(mean_ratio, KEY, "left")
    horizon = horizon.withColumn("pred_log_rev", F.lit(0.0)).withColumn("pred_log_cogs", F.lit(0.0))
    return finish_forecast(horizon, prepared.bounds, cfg)


def seasonal_baseline_forecast(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per store horizon forecast from trend and seasonality alone, with margin limits."""
    return baseline_forecast(_prepared(spark, root, cfg), cfg)


@dataclass(frozen=True)
class Member:
    """One boosted-tree member of an ensemble."""

    weight: float
    depth: int
    loss: str
    subsample: float
    seed: int


# Three members: a shallow squared-loss model carries most weight, a deeper
# absolute-loss model adds robustness to outlier days, a deeper squared-loss
# model with another subsample adds variety.
REVENUE_MEMBERS = (
    Member(0.40, 3, "squared", 0.80, 42),
    Member(0.35, 4, "absolute", 0.80, 42),
    Member(0.25, 4, "squared", 0.75, 42),
)
RATIO_MEMBER = Member(1.0, 3, "squared", 0.80, 42)


@dataclass(frozen=True)
class ModelConfig:
    """Learning of every member: the rounds are those with the smallest error on held-out days.

    A trial fit of ``max_rounds`` leaves out the closing ``held_out_share`` of
    the training span, as the horizon lies behind it too, and is scored on it
    after each round; the final fit uses all days.
    """

    max_rounds: int = 60
    held_out_share: float = 0.2
    step: float = 0.15
    cost_max_depth: int = 3
    # Fits submitted at once from a thread pool, as Spark ML's tuners do;
    # each fit is still one distributed job chain, results do not change.
    parallelism: int = 4


def _gbt(member: Member, target: str, cfg: ModelConfig, rounds: int, depth_cap: int | None = None) -> GBTRegressor:
    depth = min(member.depth, depth_cap) if depth_cap else member.depth
    return GBTRegressor(
        featuresCol="features",
        labelCol=target,
        predictionCol="prediction",
        maxIter=rounds,
        maxDepth=depth,
        stepSize=cfg.step,
        subsamplingRate=member.subsample,
        lossType=member.loss,
        seed=member.seed,
        maxBins=64,
    )


def _fit_all(train: DataFrame, specs, cfg: ModelConfig) -> list:
    """Fit one model per (target, member, depth_cap) spec, several at a time."""
    first, last = train.agg(F.min("Date"), F.max("Date")).first()
    held_out = F.col("Date") > F.lit(last - (last - first) * cfg.held_out_share)

    def fit(spec):
        target, member, depth_cap = spec
        known = train.where(F.col(target).isNotNull())
        trial = _gbt(member, target, cfg, cfg.max_rounds, depth_cap).fit(known.where(~held_out))
        errors = trial.evaluateEachIteration(known.where(held_out), member.loss)
        return _gbt(member, target, cfg, errors.index(min(errors)) + 1, depth_cap).fit(known)

    with ThreadPool(max(1, min(cfg.parallelism, len(specs)))) as pool:
        return pool.map(fit, specs)


# Per learned target: the column that its prediction gets, and the ensemble.
ENSEMBLES = {
    "log_rev_ratio": ("pred_log_rev", REVENUE_MEMBERS),
    "log_cogs_ratio": ("pred_log_cogs", REVENUE_MEMBERS),
    "cogs_ratio": ("pred_ratio", (RATIO_MEMBER,)),
}


class FittedForecast:
    """Fitted models with the horizon days that they can be asked for.

    ``days`` holds the model input and the expected values of each store and
    horizon day, ``models`` the members of each ensemble by target.  A day's
    forecast depends on its own row alone, so it is the same whichever days
    are asked for.
    """

    def __init__(self, days: DataFrame, bounds: DataFrame, models: dict[str, list], cfg: ForecastConfig = DEFAULT) -> None:
        self.days, self.bounds, self.models, self.cfg = days, bounds, models, cfg

    def forecast(self, dates: DataFrame | None = None) -> DataFrame:
        """Revenue and cost per store and day, of the whole horizon or of the wanted ``dates``.

        ``dates`` has a Date column, and store_id if the days differ by store.
        Repeats count once; dates outside the horizon give no row.
        """
        scored = self.days if dates is None else chosen_days(self.days, dates)
        for target, (prediction, members) in ENSEMBLES.items():
            terms = []
            for member, model in zip(members, self.models[target]):
                terms.append(F.col(f"{prediction}_{len(terms)}") * member.weight)
                scored = model.transform(scored).withColumnRenamed("prediction", f"{prediction}_{len(terms) - 1}")
            scored = scored.withColumn(prediction, reduce(add, terms))
        return finish_forecast(scored, self.bounds, self.cfg)

    def save(self, path: str) -> None:
        """Save to a new folder, from which ``load`` takes the forecast without fitting again."""
        self.days.write.parquet(f"{path}/days")
        self.bounds.write.parquet(f"{path}/bounds")
        for target, models in self.models.items():
            for i, model in enumerate(models):
                model.save(f"{path}/models/{target}-{i}")

    @classmethod
    def load(cls, spark: SparkSession, path: str, cfg: ForecastConfig = DEFAULT) -> FittedForecast:
        """A saved forecast; ``cfg`` gives the blending and clipping of costs."""
        models = {
            target: [GBTRegressionModel.load(f"{path}/models/{target}-{i}") for i in range(len(members))]
            for target, (_, members) in ENSEMBLES.items()
        }
        return cls(spark.read.parquet(f"{path}/days"), spark.read.parquet(f"{path}/bounds"), models, cfg)


def chosen_days(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """The rows whose Date, and store_id if ``dates`` has it, is among ``dates``."""
    return rows.join(dates, [c for c in (KEY, "Date") if c in rows.columns and c in dates.columns], "left_semi")


def learned_forecast(
    spark: SparkSession,
    series: DataFrame,
    promotions: DataFrame,
    cfg: ForecastConfig = DEFAULT,
    model_cfg: ModelConfig = ModelConfig(),
) -> DataFrame:
    """Seven fits on training days (3 revenue, 3 cost, 1 cost share), then the bounded forecast."""
    return forecast_prepared(spark, series, promotions, ff.prepare(series, cfg), cfg, model_cfg)


def fit_forecast(
    spark: SparkSession,
    series: DataFrame,
    promotions: DataFrame,
    prepared: ff.SeriesModel,
    cfg: ForecastConfig = DEFAULT,
    model_cfg: ModelConfig = ModelConfig(),
) -> FittedForecast:
    """The models fitted on all training days of tables prepared by ``ff.prepare(series, cfg)``."""
    table = ff.feature_table(spark, series, promotions, prepared, cfg)
    assembler = VectorAssembler(inputCols=[KEY, *ff.FEATURES], outputCol="features", handleInvalid="keep")
    assembled = materialize(
        assembler.transform(table.withColumn(KEY, F.col(KEY).cast("double")).where(F.col("is_train") | F.col("is_horizon")))
        .select(F.col(KEY).cast("bigint").alias(KEY), "Date", "features", *ff.TARGETS, "is_train", "is_horizon")
    )
    caps = {"log_cogs_ratio": model_cfg.cost_max_depth}
    specs = [(target, member, caps.get(target)) for target, (_, members) in ENSEMBLES.items() for member in members]
    fitted = iter(_fit_all(assembled.where(F.col("is_train")), specs, model_cfg))
    models = {target: [next(fitted) for _ in members] for target, (_, members) in ENSEMBLES.items()}
    expected = prepared.expected.select(KEY, "Date", "expected_revenue", "expected_cogs")
    days = assembled.where(F.col("is_horizon")).select(KEY, "Date", "features").join(expected, [KEY, "Date"], "left")
    return FittedForecast(days, prepared.bounds, models, cfg)


def forecast_prepared(
    spark: SparkSession,
    series: DataFrame,
    promotions: DataFrame,
    prepared: ff.SeriesModel,
    cfg: ForecastConfig = DEFAULT,
    model_cfg: ModelConfig = ModelConfig(),
) -> DataFrame:
    """The learned forecast of the whole horizon on prepared tables."""
    return fit_forecast(spark, series, promotions, prepared, cfg, model_cfg).forecast()


def revenue_cost_forecast(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT, model_cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Per store daily revenue and cost forecast for the horizon."""
    return learned_forecast(spark, ff.store_series(spark, root), read_table(spark, root, "promotions"), cfg, model_cfg)


def company_revenue_forecast(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT, model_cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Total daily revenue and cost over all stores for the horizon."""
    fc = learned_forecast(spark, ff.company_series(spark, root), read_table(spark, root, "promotions"), cfg, model_cfg)
    return fc.select("Date", "Revenue", "COGS")


def campaign_forecast(campaign_days: DataFrame, forecast: DataFrame) -> DataFrame:
    """Forecast totals of each campaign and year; a day of several campaigns counts fully in each."""
    totals = campaign_days.join(forecast, "Date", "left").groupBy("template", F.year("Date").alias("year")).agg(
        F.count(F.lit(1)).alias("days"), money_sum("Revenue").alias("revenue"), money_sum("COGS").alias("cogs")
    )
    return totals.withColumn("margin_pct", safe_div(100.0 * (F.col("revenue") - F.col("cogs")), F.col("revenue")))


def campaign_window_forecast(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT, model_cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Company revenue, cost and margin that the forecast gives for each recurring campaign of the horizon."""
    series, promotions = ff.company_series(spark, root), read_table(spark, root, "promotions")
    fitted = fit_forecast(spark, series, promotions, ff.prepare(series, cfg), cfg, model_cfg)
    days = ff.campaign_dates(ff.horizon_dates(spark, cfg), promotions)
    return campaign_forecast(days, fitted.forecast(days.select("Date")))


def write_forecast_csv(forecast: DataFrame, path: str, dates: DataFrame | None = None) -> None:
    """Write the forecast as CSV, Date as YYYY-MM-DD, sorted by store and Date.

    ``dates`` asks for chosen days only: a table with a Date column, and
    store_id if the days differ by store.
    """
    keys = [c for c in (KEY, "Date") if c in forecast.columns]
    write_sorted_csv(forecast if dates is None else chosen_days(forecast, dates), path, keys, date_cols=["Date"])


def diagnostics(dense: DataFrame, forecast: DataFrame) -> DataFrame:
    """Training vs forecast share of cost-above-revenue days, and forecast means, per store."""
    train = ff.inverted_margin_days(dense).select(KEY, F.col("inverted_share").alias("train_inverted_share"))
    margin = F.when(F.col("Revenue") != 0, 100.0 * (F.col("Revenue") - F.col("COGS")) / F.col("Revenue"))
    fc = forecast.groupBy(KEY).agg(
        F.avg(F.when(F.col("COGS") >= F.col("Revenue"), 1.0).otherwise(0.0)).alias("forecast_inverted_share"),
        F.avg("Revenue").alias("mean_revenue"),
        F.avg("COGS").alias("mean_cogs"),
        F.avg(margin).alias("mean_margin_pct"),
    )
    out = train.join(fc, KEY, "full_outer")
    return out.select(
        KEY,
        "train_inverted_share",
        "forecast_inverted_share",
        F.abs(F.col("forecast_inverted_share") - F.col("train_inverted_share")).alias("share_gap"),
        "mean_revenue",
        "mean_cogs",
        "mean_margin_pct",
    )


def forecast_diagnostics(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT, model_cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Inverted-day shares of training and forecast, and the forecast summary per store."""
    dense = ff.densify(ff.store_series(spark, root), cfg)
    return diagnostics(dense, revenue_cost_forecast(spark, root, cfg, model_cfg))


# ------------------------------------------------------------------ backtest


def backtest_config(cfg: ForecastConfig = DEFAULT, holdout_months: int = 12) -> ForecastConfig:
    """The forecast settings with the last ``holdout_months`` of training held out.

    The held-out span becomes the horizon: it starts on the first day of the
    month ``holdout_months`` months before the day after the training cut and
    ends on the cut.  Growth and all other settings stay as configured, so the
    backtest scores the forecast method exactly as it is run.
    """
    if holdout_months < 1:
        raise ValueError("holdout_months must be at least 1")
    end = date.fromisoformat(cfg.train_end)
    after = end + timedelta(days=1)
    months = after.year * 12 + (after.month - 1) - holdout_months
    start = date(months // 12, months % 12 + 1, 1)
    return replace(
        cfg,
        train_end=(start - timedelta(days=1)).isoformat(),
        horizon_start=start.isoformat(),
        horizon_end=end.isoformat(),
    )


def backtest_errors(actuals: DataFrame, learned: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per store error of a learned and a baseline forecast against actual days.

    ``actuals`` holds (store_id, Date, Revenue, COGS) of the held-out days with
    known revenue; both forecasts hold (store_id, Date, Revenue, COGS).  WAPE is
    the summed absolute error over the summed absolute actual value; bias is
    the summed signed error over the summed actual value; skill is one minus
    the learned WAPE over the baseline WAPE (positive when the learned model
    beats trend and seasonality alone).  Cost errors count days whose actual
    cost is known.  Every term is a per-store aggregate, so the work is one
    shuffle by store over the held-out rows.
    """
    a = actuals.select(KEY, "Date", F.col("Revenue").alias("a_rev"), F.col("COGS").alias("a_cogs"))
    m = learned.select(KEY, "Date", F.col("Revenue").alias("m_rev"), F.col("COGS").alias("m_cogs"))
    b = baseline.select(KEY, "Date", F.col("Revenue").alias("b_rev"), F.col("COGS").alias("b_cogs"))
    rows = a.join(m, [KEY, "Date"], "left").join(b, [KEY, "Date"], "left")

    def abs_err(pred, actual):
        return F.sum(F.abs(F.col(pred) - F.col(actual)))

    per_store = rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("holdout_days"),
        F.sum("a_rev").alias("actual_revenue"),
        F.sum("m_rev").alias("forecast_revenue"),
        F.avg(F.abs(F.col("m_rev") - F.col("a_rev"))).alias("revenue_mae"),
        abs_err("m_rev", "a_rev").alias("_m_rev_err"),
        abs_err("b_rev", "a_rev").alias("_b_rev_err"),
        F.sum(F.col("m_rev") - F.col("a_rev")).alias("_m_rev_bias"),
        F.sum(F.abs("a_rev")).alias("_a_rev_abs"),
        F.avg(F.abs(F.col("m_cogs") - F.col("a_cogs"))).alias("cogs_mae"),
        abs_err("m_cogs", "a_cogs").alias("_m_cogs_err"),
        abs_err("b_cogs", "a_cogs").alias("_b_cogs_err"),
        F.sum(F.when(F.col("a_cogs").isNotNull(), F.abs("a_cogs"))).alias("_a_cogs_abs"),
    )
    rev_wape = safe_div(F.col("_m_rev_err"), F.col("_a_rev_abs"))
    base_rev_wape = safe_div(F.col("_b_rev_err"), F.col("_a_rev_abs"))
    cogs_wape = safe_div(F.col("_m_cogs_err"), F.col("_a_cogs_abs"))
    base_cogs_wape = safe_div(F.col("_b_cogs_err"), F.col("_a_cogs_abs"))
    return per_store.select(
        KEY,
        "holdout_days",
        "actual_revenue",
        "forecast_revenue",
        "revenue_mae",
        rev_wape.alias("revenue_wape"),
        safe_div(F.col("_m_rev_bias"), F.col("actual_revenue")).alias("revenue_bias"),
        base_rev_wape.alias("baseline_revenue_wape"),
        (F.lit(1.0) - safe_div(rev_wape, base_rev_wape)).alias("revenue_skill"),
        "cogs_mae",
        cogs_wape.alias("cogs_wape"),
        base_cogs_wape.alias("baseline_cogs_wape"),
        (F.lit(1.0) - safe_div(cogs_wape, base_cogs_wape)).alias("cogs_skill"),
    )


def backtest(
    spark: SparkSession,
    series: DataFrame,
    promotions: DataFrame,
    cfg: ForecastConfig = DEFAULT,
    model_cfg: ModelConfig = ModelConfig(),
    holdout_months: int = 12,
) -> DataFrame:
    """Refit on the series up to the held-out span, forecast it and score both forecasts.

    Every step filters training rows by the moved cut, so no held-out value
    reaches the trend, the seasonal levels, the margin bounds or the models.
    """
    bt = backtest_config(cfg, holdout_months)
    prepared = ff.prepare(series, bt)
    learned = forecast_prepared(spark, series, promotions, prepared, bt, model_cfg)
    actuals = prepared.dense.where(F.col("is_horizon") & F.col("Revenue").isNotNull()).select(KEY, "Date", "Revenue", "COGS")
    return backtest_errors(actuals, learned, baseline_forecast(prepared, bt))


def store_forecast_backtest(
    spark: SparkSession,
    root: str,
    cfg: ForecastConfig = DEFAULT,
    model_cfg: ModelConfig = ModelConfig(),
    holdout_months: int = 12,
) -> DataFrame:
    """Per store error of the forecast on the last training year, held out."""
    return backtest(spark, ff.store_series(spark, root), read_table(spark, root, "promotions"), cfg, model_cfg, holdout_months)
