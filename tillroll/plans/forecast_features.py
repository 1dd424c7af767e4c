"""Daily series preparation and features for the revenue and cost forecast.

Every function works on a keyed series table ``(store_id, Date, Revenue,
COGS)``; windows partition by store_id and order by Date, so the work
spreads over stores and each partition holds one row per calendar day of
one store.  Calendar-level tables (one row per date, or per month-day) are
bounded by the number of days and are broadcast to the store-day rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import (
    LUNAR_NEW_YEAR_WINDOWS,
    PRE_HOLIDAY_DAYS,
    PRE_HOLIDAY_DECAY,
    calendar_columns,
    month_day,
)
from tillroll.functions.numeric import safe_div
from tillroll.operators.resolve import resolved_daily_revenue
from tillroll.operators.timeseries import (
    centred_mean,
    date_sequence,
    dense_calendar,
    fill_forward_backward,
    lag_columns,
    trailing_stats,
)
from tillroll.session import materialize
from tillroll.sources.tables import read_table

KEY = "store_id"

# Recurring campaigns that only run in odd years.
ODD_YEAR_ONLY_TEMPLATES = ("Rural Special", "Urban Blowout")

# Guard added to numerator and denominator of ratios of daily values.
EPS = 1e-6


@dataclass(frozen=True)
class ForecastConfig:
    """Training cut, forecast horizon and the fixed growth assumptions.

    Growth is given per half-year for the first and second year after the
    cut; the second year compounds on the first.
    """

    train_end: str = "2022-12-31"
    horizon_start: str = "2023-01-01"
    horizon_end: str = "2024-07-01"
    growth_year1: tuple[float, float] = (0.24, 0.32)
    growth_year2: tuple[float, float] = (0.02, 0.05)
    default_bounds: tuple[float, float] = (0.55, 1.10)
    ratio_clip: tuple[float, float] = (0.70, 0.95)
    cost_blend: float = 0.7
    month_dow_weight: float = 0.60
    seed: int = 42

    @property
    def first_horizon_year(self) -> int:
        return int(self.train_end[:4]) + 1


DEFAULT = ForecastConfig()


# ------------------------------------------------------------------- series


def store_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily store revenue and cost, one row per (store_id, Date)."""
    return resolved_daily_revenue(read_table(spark, root, "daily_revenue"))


def company_series(spark: SparkSession, root: str, key_value: int = 0) -> DataFrame:
    """All stores summed per date as one series (NULLs skipped; all-NULL stays NULL)."""
    days = store_series(spark, root)
    summed = days.groupBy("Date").agg(
        F.sum(F.col("Revenue").cast("decimal(18,4)")).cast("double").alias("Revenue"),
        F.sum(F.col("COGS").cast("decimal(18,4)")).cast("double").alias("COGS"),
    )
    return summed.select(F.lit(key_value).cast("bigint").alias(KEY), "Date", "Revenue", "COGS")


def densify(series: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Each store on a dense daily calendar from its first date to the horizon end."""
    spine = dense_calendar(series, [KEY], "Date", cfg.horizon_end)
    dense = spine.join(series, [KEY, "Date"], "left")
    is_train = (F.col("Date") <= F.lit(cfg.train_end).cast("date")) & F.col("Revenue").isNotNull()
    is_horizon = F.col("Date").between(F.lit(cfg.horizon_start).cast("date"), F.lit(cfg.horizon_end).cast("date"))
    return dense.select(KEY, "Date", "Revenue", "COGS", is_train.alias("is_train"), is_horizon.alias("is_horizon"))


def calendar_dates(series: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Every date from the first date of any series to the horizon end."""
    first = series.agg(F.min("Date").alias("first"))
    return first.select(F.explode(date_sequence(F.col("first"), F.lit(cfg.horizon_end).cast("date"))).alias("Date"))


def calendar_features(dates: DataFrame) -> DataFrame:
    """Calendar feature columns per date."""
    return dates.select("Date", *calendar_columns("Date"))


def lunar_new_year_effect(spark: SparkSession, dates: DataFrame) -> DataFrame:
    """is_tet inside a holiday window; pre_tet = exp(-d/10) for d = 1..29 days before it."""
    windows = spark.createDataFrame(list(LUNAR_NEW_YEAR_WINDOWS), "s string, e string").select(
        F.col("s").cast("date").alias("s"), F.col("e").cast("date").alias("e")
    )
    inside = windows.select(F.explode(date_sequence(F.col("s"), F.col("e"))).alias("Date")).select(
        "Date", F.lit(1).alias("tet")
    )
    before = windows.select(
        "s", F.explode(date_sequence(F.date_sub("s", PRE_HOLIDAY_DAYS), F.date_sub("s", 1))).alias("Date")
    ).select("Date", F.datediff("s", "Date").alias("d"))
    run_up = before.select(
        "Date",
        F.when(F.col("d") < PRE_HOLIDAY_DAYS, F.exp(-F.col("d") / PRE_HOLIDAY_DECAY)).otherwise(0.0).alias("pre"),
    )
    marks = inside.unionByName(run_up.select("Date", F.lit(0).alias("tet"), "pre"), allowMissingColumns=True)
    per_day = marks.groupBy("Date").agg(F.max("tet").alias("tet"), F.max("pre").alias("pre"))
    return dates.join(F.broadcast(per_day), "Date", "left").select(
        "Date",
        F.coalesce("tet", F.lit(0)).cast("int").alias("is_tet"),
        F.coalesce("pre", F.lit(0.0)).cast("double").alias("pre_tet"),
    )


def promo_template_days(promotions: DataFrame) -> DataFrame:
    """Month-days on which each recurring promotion template runs, with its discount.

    A template is the campaign name without its digits (a trailing space
    makes another template); its latest edition gives the (month, day)
    window, which wraps the year end when it starts after it ends.
    ``odd_only`` templates run in odd years only.
    """
    named = promotions.withColumn("template", F.regexp_replace("promo_name", "[0-9]+", ""))
    latest = named.groupBy("template").agg(F.max(F.struct("start_date", "end_date", "discount_value")).alias("v"))
    ref = 2000  # a leap year, so 29 February has a place
    s = F.make_date(F.lit(ref), F.month("v.start_date"), F.dayofmonth("v.start_date"))
    e = F.make_date(F.lit(ref), F.month("v.end_date"), F.dayofmonth("v.end_date"))
    year_end = F.make_date(F.lit(ref), F.lit(12), F.lit(31))
    year_start = F.make_date(F.lit(ref), F.lit(1), F.lit(1))
    days = F.when(s <= e, date_sequence(s, e)).otherwise(F.concat(date_sequence(s, year_end), date_sequence(year_start, e)))
    odd_only = F.trim("template").isin(*ODD_YEAR_ONLY_TEMPLATES)
    expanded = latest.select("template", F.explode(days).alias("d"), F.col("v.discount_value").alias("discount"), odd_only.alias("odd_only"))
    return expanded.select("template", month_day("d").alias("mmdd"), "discount", "odd_only")


def promo_month_days(promotions: DataFrame) -> DataFrame:
    """Per month-day (at most 366 rows): how many templates run and their discount sum.

    Both are given for all templates and for those that also run in even years.
    """
    return promo_template_days(promotions).groupBy("mmdd").agg(
        F.count(F.lit(1)).alias("promo_all"),
        F.sum("discount").alias("discount_all"),
        F.sum(F.when(~F.col("odd_only"), 1).otherwise(0)).alias("promo_even"),
        F.sum(F.when(~F.col("odd_only"), F.col("discount")).otherwise(0.0)).alias("discount_even"),
    )


def campaign_dates(dates: DataFrame, promotions: DataFrame) -> DataFrame:
    """Each recurring template with those of ``dates`` on which it runs."""
    days = dates.withColumn("mmdd", month_day("Date")).join(promo_template_days(promotions), "mmdd")
    return days.where(~F.col("odd_only") | (F.year("Date") % 2 == 1)).select("template", "Date")


def horizon_dates(spark: SparkSession, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Every date of the forecast horizon."""
    first, last = (F.lit(d).cast("date") for d in (cfg.horizon_start, cfg.horizon_end))
    return spark.range(1).select(F.explode(date_sequence(first, last)).alias("Date"))


def promo_calendar(dates: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per date: active recurring promotions and the sum of their discount values."""
    rules = promo_month_days(promotions)
    joined = dates.withColumn("mmdd", month_day("Date")).join(F.broadcast(rules), "mmdd", "left")
    odd = F.year("Date") % 2 == 1
    return joined.select(
        "Date",
        F.coalesce(F.when(odd, F.col("promo_all")).otherwise(F.col("promo_even")), F.lit(0)).cast("int").alias("promo"),
        F.coalesce(F.when(odd, F.col("discount_all")).otherwise(F.col("discount_even")), F.lit(0.0)).cast("double").alias("discount"),
    )


# -------------------------------------------------------------- decomposition


def _train(dense: DataFrame) -> DataFrame:
    return dense.where(F.col("is_train"))


def trend_scale(dense: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per store and (year, month): yearly level relative to the latest training year.

    Horizon years use the fixed growth instead (cost follows revenue growth);
    other years get 1.0.
    """
    train = _train(dense).withColumn("year", F.year("Date"))
    yearly = train.groupBy(KEY, "year").agg(F.avg("Revenue").alias("yr_r"), F.avg("COGS").alias("yr_c"))
    latest = yearly.groupBy(KEY).agg(F.max(F.struct("year", "yr_r", "yr_c")).alias("L")).select(
        KEY, F.col("L.yr_r").alias("base_r"), F.col("L.yr_c").alias("base_c")
    )
    ratios = yearly.join(latest, KEY).select(
        KEY, "year", safe_div(F.col("yr_r"), F.col("base_r")).alias("r_ratio"), safe_div(F.col("yr_c"), F.col("base_c")).alias("c_ratio")
    )
    months = dense.select(KEY, F.year("Date").alias("year"), F.month("Date").alias("month")).distinct()
    y1 = cfg.first_horizon_year
    g1a, g1b = cfg.growth_year1
    g2a, g2b = cfg.growth_year2
    first_half = F.col("month") <= 6
    horizon = (
        F.when((F.col("year") == y1) & first_half, F.lit(1 + g1a))
        .when(F.col("year") == y1, F.lit(1 + g1b))
        .when((F.col("year") == y1 + 1) & first_half, F.lit((1 + g1a) * (1 + g2a)))
        .when(F.col("year") == y1 + 1, F.lit((1 + g1b) * (1 + g2b)))
    )
    joined = months.join(ratios, [KEY, "year"], "left")
    is_train_year = F.col("r_ratio").isNotNull() | F.col("c_ratio").isNotNull()
    rts = F.coalesce(horizon, F.when(is_train_year, F.col("r_ratio")), F.lit(1.0))
    cts = F.coalesce(horizon, F.when(is_train_year, F.col("c_ratio")), F.lit(1.0))
    return joined.select(KEY, F.col("year").cast("int"), F.col("month").cast("int"), rts.alias("rts"), cts.alias("cts"))


def _normalised_train(dense: DataFrame, trend: DataFrame) -> DataFrame:
    train = _train(dense).withColumn("year", F.year("Date")).withColumn("month", F.month("Date"))
    joined = train.join(trend, [KEY, "year", "month"], "left")
    return joined.withColumn("nr", safe_div(F.col("Revenue"), F.col("rts"))).withColumn(
        "nc", safe_div(F.col("COGS"), F.col("cts"))
    )


def seasonal_month_dow(dense: DataFrame, trend: DataFrame) -> DataFrame:
    """Mean trend-normalised revenue and cost per store, month and weekday (Mon=0)."""
    norm = _normalised_train(dense, trend)
    return norm.groupBy(KEY, F.month("Date").alias("month"), F.weekday("Date").alias("dayofweek")).agg(
        F.avg("nr").alias("seasonal_rev"), F.avg("nc").alias("seasonal_cogs")
    )


def seasonal_day_of_year(dense: DataFrame, trend: DataFrame) -> DataFrame:
    """Per store and day of year: mean normalised values smoothed over +-3 present days."""
    norm = _normalised_train(dense, trend)
    per_doy = norm.groupBy(KEY, F.dayofyear("Date").alias("dayofyear")).agg(
        F.avg("nr").alias("r"), F.avg("nc").alias("c")
    )
    return per_doy.select(
        KEY,
        "dayofyear",
        centred_mean("r", [KEY], "dayofyear", 3).alias("doy_rev"),
        centred_mean("c", [KEY], "dayofyear", 3).alias("doy_cogs"),
    )


def expected_values(dense: DataFrame, trend: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per store-day: blended seasonal level times trend, for revenue and cost."""
    smd = seasonal_month_dow(dense, trend)
    sdoy = seasonal_day_of_year(dense, trend)
    days = dense.select(
        KEY,
        "Date",
        F.year("Date").alias("year"),
        F.month("Date").alias("month"),
        F.weekday("Date").alias("dayofweek"),
        F.dayofyear("Date").alias("dayofyear"),
    )
    joined = days.join(smd, [KEY, "month", "dayofweek"], "left").join(sdoy, [KEY, "dayofyear"], "left")
    filled = joined.select(
        KEY,
        "Date",
        "year",
        "month",
        *[fill_forward_backward(c, [KEY], "Date").alias(c) for c in ("seasonal_rev", "seasonal_cogs", "doy_rev", "doy_cogs")],
    )
    w = cfg.month_dow_weight
    blended = filled.select(
        KEY,
        "Date",
        "year",
        "month",
        (w * F.col("seasonal_rev") + (1 - w) * F.col("doy_rev")).alias("blended_rev"),
        (w * F.col("seasonal_cogs") + (1 - w) * F.col("doy_cogs")).alias("blended_cogs"),
    )
    out = blended.join(trend, [KEY, "year", "month"], "left")
    return out.select(
        KEY,
        "Date",
        "blended_rev",
        "blended_cogs",
        (F.col("blended_rev") * F.col("rts")).alias("expected_revenue"),
        (F.col("blended_cogs") * F.col("cts")).alias("expected_cogs"),
    )


def residual_target(dense: DataFrame, expected: DataFrame) -> DataFrame:
    """Learning targets on training days: log ratios of actual to expected, and cost share."""
    train = _train(dense).join(expected, [KEY, "Date"], "left")
    return train.select(
        KEY,
        "Date",
        F.ln(safe_div(F.col("Revenue") + EPS, F.col("expected_revenue") + EPS)).alias("log_rev_ratio"),
        F.ln(safe_div(F.col("COGS") + EPS, F.col("expected_cogs") + EPS)).alias("log_cogs_ratio"),
        safe_div(F.col("COGS"), F.col("Revenue") + EPS).alias("cogs_ratio"),
    )


def lag_features(dense: DataFrame, lags=(7, 14, 28, 364)) -> DataFrame:
    """Revenue and cost of the same store k days earlier on the dense calendar."""
    return dense.select(
        KEY,
        "Date",
        *lag_columns("Revenue", lags, [KEY], "Date", "rev_lag_"),
        *lag_columns("COGS", lags, [KEY], "Date", "cogs_lag_"),
    )


def rolling_features(dense: DataFrame, widths=(7, 14, 30)) -> DataFrame:
    """Trailing mean and sample deviation of revenue over the w days before each day."""
    return dense.select(KEY, "Date", *trailing_stats("Revenue", widths, [KEY], "Date", "rev_roll"))


def margin_bounds(dense: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per store and month 1..12: 2nd and 98th percentile of cost over revenue on training days.

    Exact percentiles keep one count per distinct ratio of a store-month,
    which is bounded by the days of that month over the training years.
    """
    train = _train(dense).withColumn("ratio", safe_div(F.col("COGS"), F.col("Revenue") + EPS)).where(
        F.col("ratio").isNotNull()
    )
    q = train.groupBy(KEY, F.month("Date").alias("month")).agg(
        F.percentile("ratio", F.array(F.lit(0.02), F.lit(0.98))).alias("q")
    )
    grid = dense.select(KEY).distinct().select(KEY, F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    lo, hi = cfg.default_bounds
    out = grid.join(q, [KEY, "month"], "left")
    return out.select(
        KEY,
        F.col("month").cast("int"),
        F.coalesce(F.col("q")[0], F.lit(lo)).alias("lo"),
        F.coalesce(F.col("q")[1], F.lit(hi)).alias("hi"),
        F.col("q").isNotNull().alias("has_data"),
    )


def inverted_margin_days(dense: DataFrame) -> DataFrame:
    """Per store: training days and the share on which cost reached revenue."""
    train = _train(dense)
    return train.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("train_days"),
        F.sum(F.when(F.col("COGS") >= F.col("Revenue"), 1).otherwise(0)).cast("bigint").alias("inverted_days"),
    ).withColumn("inverted_share", safe_div(F.col("inverted_days").cast("double"), F.col("train_days").cast("double")))


FEATURES = (
    "month",
    "day",
    "dayofweek",
    "dayofyear",
    "weekofyear",
    "is_weekend",
    "is_holiday",
    "is_payday",
    "sin_1",
    "cos_1",
    "sin_2",
    "cos_2",
    "sin_dow",
    "cos_dow",
    "promo",
    "discount",
    "is_tet",
    "pre_tet",
)

TARGETS = ("log_rev_ratio", "log_cogs_ratio", "cogs_ratio")


class SeriesModel:
    """The prepared tables of one forecast run, each built when first used and then shared.

    The dense calendar and the expected values feed several later steps, so
    both are checkpointed once instead of being recomputed per branch.
    """

    def __init__(self, series: DataFrame, cfg: ForecastConfig = DEFAULT) -> None:
        self.series, self.cfg = series, cfg

    @cached_property
    def dense(self) -> DataFrame:
        return materialize(densify(self.series, self.cfg))

    @cached_property
    def trend(self) -> DataFrame:
        return trend_scale(self.dense, self.cfg)

    @cached_property
    def expected(self) -> DataFrame:
        return materialize(expected_values(self.dense, self.trend, self.cfg))

    @cached_property
    def residual(self) -> DataFrame:
        return residual_target(self.dense, self.expected)

    @cached_property
    def bounds(self) -> DataFrame:
        return margin_bounds(self.dense, self.cfg)


def prepare(series: DataFrame, cfg: ForecastConfig = DEFAULT) -> SeriesModel:
    """Dense calendar, trend, expected values, targets and bounds of a series table."""
    return SeriesModel(series, cfg)


def feature_table(spark: SparkSession, series: DataFrame, promotions: DataFrame, prepared: SeriesModel, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per store-day model input: the eighteen features, targets and split flags."""
    dates = calendar_dates(series, cfg)
    cal = calendar_features(dates)
    daily = (
        cal.join(promo_calendar(dates, promotions), "Date")
        .join(lunar_new_year_effect(spark, dates), "Date")
        .select("Date", *FEATURES)
    )
    base = prepared.dense.select(KEY, "Date", "is_train", "is_horizon")
    # The per-date table is bounded by the calendar (one row per day), so it
    # is broadcast to the store-day rows.
    with_features = base.join(F.broadcast(daily), "Date").join(prepared.residual, [KEY, "Date"], "left")
    return with_features.select(KEY, "Date", *FEATURES, *TARGETS, "is_train", "is_horizon")
