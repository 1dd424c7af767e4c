"""Measured yearly growth of each store against the growth that the forecast assumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import forecast_features as ff
from tillroll.plans.forecast_features import DEFAULT, KEY, ForecastConfig
from tillroll.plans.forecast_sql import EXPECTED_CTES


def _half():
    return F.when(F.month("Date") <= 6, 1).otherwise(2).alias("half")


def measured_growth(dense: DataFrame) -> DataFrame:
    """Yearly revenue growth per store and half-year, between the first and last year with data in all six months.

    Levels are means over the days with revenue, so missing days do not count as zero.
    """
    halves = dense.where("is_train").groupBy(KEY, _half(), F.year("Date").alias("year"))
    levels = halves.agg(F.avg("Revenue").alias("level"), F.count_distinct(F.month("Date")).alias("months")).where("months = 6")
    ends = levels.groupBy(KEY, "half").agg(F.min(F.struct("year", "level")).alias("first"), F.max(F.struct("year", "level")).alias("last"))
    years = F.col("last.year") - F.col("first.year")
    growth = F.pow(F.col("last.level") / F.col("first.level"), 1 / years) - 1
    return ends.where(years > 0).select(
        KEY,
        "half",
        F.col("first.year").alias("first_year"),
        F.col("last.year").alias("last_year"),
        F.when((F.col("first.level") > 0) & (F.col("last.level") > 0), growth).alias("measured_growth"),
    )


def growth_rate_review(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """What the first forecast year would be if the measured growth replaced the assumed one."""
    prepared = ff.prepare(ff.store_series(spark, root), cfg)
    year = prepared.expected.where(F.year("Date") == cfg.first_horizon_year)
    expected = year.groupBy(KEY, _half()).agg(F.sum("expected_revenue").alias("expected_assumed"))
    first, second = map(F.lit, cfg.growth_year1)
    reviewed = measured_growth(prepared.dense).join(expected, [KEY, "half"], "left")
    reviewed = reviewed.withColumn("assumed_growth", F.when(F.col("half") == 1, first).otherwise(second))
    changed = F.col("expected_assumed") * (1 + F.col("measured_growth")) / (1 + F.col("assumed_growth"))
    columns = (KEY, "half", "first_year", "last_year", "measured_growth", "assumed_growth", "expected_assumed")
    return reviewed.select(*columns, changed.alias("expected_measured"))


GROWTH_RATE_REVIEW_SQL = "with " + EXPECTED_CTES + """
, levels as (select store_id, case when month("Date") <= 6 then 1 else 2 end as half, year("Date") as yr, avg(Revenue) as level
             from dense where is_train group by all having count(distinct month("Date")) = 6)
, ends as (select store_id, half, min(yr) as y0, max(yr) as y1, arg_min(level, yr) as l0, arg_max(level, yr) as l1
           from levels group by all having y1 > y0)
, growth as (select *, case when l0 > 0 and l1 > 0 then pow(l1 / l0, 1.0 / (y1 - y0)) - 1 end as measured,
                    case half when 1 then 0.24 else 0.32 end as assumed from ends)
, sums as (select store_id, case when month("Date") <= 6 then 1 else 2 end as half, sum(expected_revenue) as total
           from expected where year("Date") = 2023 group by all)
select g.store_id, g.half::int as half, y0::int as first_year, y1::int as last_year, measured as measured_growth,
       assumed::double as assumed_growth, total as expected_assumed, total * (1 + measured) / (1 + assumed) as expected_measured
from growth g left join sums s on g.store_id = s.store_id and g.half = s.half
"""
