"""Campaign effect: store revenue on promotion days against comparable days.

Every dated promotion (one row per promo_id) is compared store by store
with the time just before it starts.  The comparable days are the last
``compared_days`` days before the start that no promotion covers; the
expected revenue of a promotion day is the store's mean revenue on
comparable days of the same weekday, so a campaign over a weekend is not
credited with the weekend.  Uplift is revenue over expected revenue,
minus one, rolled up per campaign template (the name without its digits,
so "Spring Sale 2019" and "Spring Sale 2020" pool).

The promotion calendar (campaigns times their days) is small next to the
store-day series and joins it on Date; AQE broadcasts it when its measured
size allows and shuffles both sides otherwise.  Every later step is a
grouped aggregate with map-side combine; no step collects a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.numeric import money_sum, safe_div
from tillroll.operators.resolve import resolved_daily_revenue, resolved_promotions
from tillroll.operators.timeseries import date_sequence
from tillroll.plans.star import DIM_PROMOTIONS_SQL, RESOLVED_DAILY_REVENUE_CTE
from tillroll.session import materialize
from tillroll.sources.tables import read_table

KEY = "store_id"

# Promotion-free days before a campaign that its days are compared with.
COMPARED_DAYS = 28


def campaign_template(name) -> Column:
    """Campaign name without digits and surrounding spaces."""
    return F.trim(F.regexp_replace(name, "[0-9]+", ""))


def promotion_days(series: DataFrame, promotions: DataFrame, compared_days: int = COMPARED_DAYS) -> DataFrame:
    """(promo_id, template, discount_value, Date, in_window) per campaign day and comparable day.

    A window that ends before it starts has no days.  Comparable days are the
    last days before the start that lie in no promotion window, however far
    back.  They are found by their number among all such days of the calendar,
    which has one row per day of the series.
    """
    promos = resolved_promotions(promotions).select(
        "promo_id", campaign_template("promo_name").alias("template"), "discount_value", "start_date", "end_date"
    )
    ids = ["promo_id", "template", "discount_value"]
    valid = F.col("start_date") <= F.col("end_date")
    window = promos.select(*ids, F.explode(F.when(valid, date_sequence(F.col("start_date"), F.col("end_date")))).alias("Date"))
    span = series.agg(F.min("Date").alias("first"), F.max("Date").alias("last"))
    calendar = span.select(F.explode(date_sequence(F.col("first"), F.col("last"))).alias("Date"))
    covered = window.select("Date", F.lit(True).alias("covered")).distinct()
    free = F.col("covered").isNull()
    number = F.count(F.when(free, 1)).over(Window.orderBy("Date")).alias("number")
    numbered = calendar.join(covered, "Date", "left").select("Date", free.alias("free"), number)
    last = promos.join(numbered.select(F.col("Date").alias("start_date"), F.col("number").alias("last")), "start_date")
    numbers = F.explode(F.sequence(F.greatest(F.col("last") - (compared_days - 1), F.lit(1)), F.col("last"))).alias("number")
    comparable = last.where("last > 0").select(*ids, numbers).join(numbered.where("free"), "number").select(*ids, "Date")
    return window.withColumn("in_window", F.lit(True)).unionByName(comparable.withColumn("in_window", F.lit(False)))


def uplift_by_store(series: DataFrame, promotions: DataFrame, compared_days: int = COMPARED_DAYS) -> DataFrame:
    """Per promotion and store: matched campaign days, their revenue and expected revenue.

    A campaign day counts when the store has revenue that day and at least
    one comparable day of the same weekday; ``unmatched_days`` counts those
    with revenue but nothing to compare with.  One grouped pass per
    (promotion, store, weekday) gathers both the campaign days and the
    comparable mean, so the series is read and joined once.
    """
    days = promotion_days(series, promotions, compared_days)
    known = series.where(F.col("Revenue").isNotNull()).select(KEY, "Date", "Revenue")
    rows = days.join(known, "Date")
    inside = F.col("in_window")
    per_dow = rows.groupBy("promo_id", "template", "discount_value", KEY, F.weekday("Date").alias("dow")).agg(
        F.count(F.when(inside, F.lit(1))).alias("win_days"),
        money_sum(F.when(inside, F.col("Revenue"))).alias("win_revenue"),
        F.avg(F.when(~inside, F.col("Revenue"))).alias("expected"),
    )
    matched = F.col("expected").isNotNull()
    return per_dow.where(F.col("win_days") > 0).groupBy("promo_id", "template", "discount_value", KEY).agg(
        F.coalesce(F.sum(F.when(matched, F.col("win_days"))), F.lit(0)).alias("days"),
        F.sum(F.when(matched, F.col("win_revenue"))).alias("promo_revenue"),
        F.sum(F.col("win_days") * F.col("expected")).alias("expected_revenue"),
        F.coalesce(F.sum(F.when(~matched, F.col("win_days"))), F.lit(0)).alias("unmatched_days"),
    )


def uplift_by_template(by_store: DataFrame) -> DataFrame:
    """Per template: campaigns, stores and store-days matched, revenue against expected, uplift %."""
    per_promo = by_store.groupBy("template", "promo_id", "discount_value").agg(
        F.sum("days").alias("days"),
        F.sum("promo_revenue").alias("promo_revenue"),
        F.sum("expected_revenue").alias("expected_revenue"),
        F.sum("unmatched_days").alias("unmatched_days"),
    )
    stores = by_store.select("template", KEY).distinct().groupBy("template").agg(F.count(F.lit(1)).alias("stores"))
    totals = per_promo.groupBy("template").agg(
        F.count(F.lit(1)).alias("promotions"),
        F.sum("days").alias("store_days"),
        F.sum("promo_revenue").alias("promo_revenue"),
        F.sum("expected_revenue").alias("expected_revenue"),
        F.avg("discount_value").alias("avg_discount"),
        F.sum("unmatched_days").alias("unmatched_days"),
    )
    uplift = (safe_div(F.col("promo_revenue"), F.col("expected_revenue")) - F.lit(1.0)) * F.lit(100.0)
    return totals.join(stores, "template").select(
        "template",
        "promotions",
        "stores",
        "store_days",
        "promo_revenue",
        "expected_revenue",
        uplift.alias("uplift_pct"),
        "avg_discount",
        "unmatched_days",
    )


def promotion_uplift(spark: SparkSession, root: str, compared_days: int = COMPARED_DAYS) -> DataFrame:
    """Revenue on promotion days against comparable promotion-free days, per campaign template."""
    series = resolved_daily_revenue(read_table(spark, root, "daily_revenue"))
    # The per-store table is small (campaigns times stores) and feeds two
    # roll-ups, so it is checkpointed once instead of recomputed per branch.
    by_store = materialize(uplift_by_store(series, read_table(spark, root, "promotions"), compared_days))
    return uplift_by_template(by_store)


# Reference query over the same tables (DuckDB): range joins instead of
# numbered days, the same resolution rules and the last 28 promotion-free days.
PROMOTION_UPLIFT_SQL = (
    "with "
    + RESOLVED_DAILY_REVENUE_CTE.strip()
    + """,
p as (select promo_id, trim(regexp_replace(promo_name, '[0-9]+', '', 'g')) as template, discount_value,
             start_date, end_date
      from ("""
    + DIM_PROMOTIONS_SQL
    + """) d),
free as (select d::date as day, row_number() over (order by d) as number
         from (select unnest(generate_series(min("Date")::timestamp, max("Date")::timestamp, interval 1 day)) as d from resolved_daily) c
         where not exists (select 1 from p q where q.start_date <= q.end_date and d::date between q.start_date and q.end_date)),
before as (select p.promo_id, max(f.number) as last from p join free f on f.day < p.start_date group by p.promo_id),
known as (select store_id, "Date", Revenue from resolved_daily where Revenue is not null),
win as (select p.promo_id, p.template, p.discount_value, k.store_id, k."Date", k.Revenue, isodow(k."Date") as dow
        from p join known k on k."Date" between p.start_date and p.end_date),
cmp as (select p.promo_id, k.store_id, isodow(k."Date") as dow, avg(k.Revenue) as expected
        from before p join free f on f.number between p.last - 27 and p.last join known k on k."Date" = f.day
        group by p.promo_id, k.store_id, isodow(k."Date")),
per_promo as (select w.template, w.promo_id, w.discount_value, count(c.expected) as days, count(*) - count(c.expected) as unmatched,
                     sum(w.Revenue) filter (where c.expected is not null) as promo_revenue, sum(c.expected) as expected_revenue
              from win w left join cmp c on w.promo_id = c.promo_id and w.store_id = c.store_id and w.dow = c.dow
              group by w.template, w.promo_id, w.discount_value),
stores as (select w.template, count(distinct w.store_id) as stores from win w group by w.template)
select t.template, count(*) as promotions, any_value(s.stores) as stores, sum(days) as store_days,
       sum(promo_revenue) as promo_revenue, sum(expected_revenue) as expected_revenue,
       100.0 * (sum(promo_revenue) / nullif(sum(expected_revenue), 0) - 1) as uplift_pct,
       avg(discount_value) as avg_discount, sum(unmatched) as unmatched_days
from per_promo t join stores s on t.template = s.template
group by t.template
"""
)
