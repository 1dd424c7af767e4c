"""Customer profiles over time, and revenue by the segment a customer had when ordering.

Every row of the change log holds the whole profile after a change.  Of a
customer's changes on one day (UTC) the last one counts; a day that leaves
segment and newsletter choice as they were starts no new version.

``ProfileHistory`` stores the last change of every customer and day, with the
version it starts, in a fixed number of buckets of customers.  A batch of
changes rebuilds only the buckets of its customers.  As a later change of a
day replaces an earlier one whichever arrives first, batches may come late,
in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import money_sum, money_sum0
from tillroll.operators.asof import latest_before
from tillroll.operators.resolve import latest_orders
from tillroll.plans.sql_common import RESOLVED_ORDERS_CTE, with_ctes
from tillroll.session import materialize
from tillroll.sources.tables import read_table

CHANGE = ("changed_at", "change_id", "customer_segment", "newsletter")
HISTORY_COLUMNS = ("customer_id", "version", "valid_from", "valid_to", "customer_segment", "newsletter", "is_current")


def last_change_of_day(changes: DataFrame) -> DataFrame:
    """One row per customer and UTC day: its latest change, then that of the greatest id."""
    days = changes.groupBy("customer_id", F.to_date("changed_at").alias("day")).agg(F.max(F.struct(*CHANGE)).alias("v"))
    return days.select("customer_id", "day", "v.*")


def with_versions(days: DataFrame) -> DataFrame:
    """The days with ``version`` and ``valid_to`` of the version that each starts; both are null if it starts none."""
    by_day = Window.partitionBy("customer_id").orderBy("day")
    profile = F.struct("customer_segment", "newsletter")
    starts = ~profile.eqNullSafe(F.lag(profile).over(by_day))
    later = by_day.rowsBetween(1, Window.unboundedFollowing)
    flagged = days.withColumn("starts", starts)
    start = F.when(F.col("starts"), F.col("day"))
    return flagged.select(
        *days.columns,
        F.when(F.col("starts"), F.count(start).over(by_day).cast("int")).alias("version"),
        F.when(F.col("starts"), F.min(start).over(later)).alias("valid_to"),
    )


def versions(days: DataFrame) -> DataFrame:
    """Versions of the customers' profiles from days that know what they start."""
    started = days.where(F.col("version").isNotNull())
    return started.select("*", F.col("day").alias("valid_from"), F.col("valid_to").isNull().alias("is_current")).select(*HISTORY_COLUMNS)


class ProfileHistory:
    """A stored profile history under ``path`` into which batches of changes are merged."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64) -> None:
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def _stored(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def merge(self, changes: DataFrame) -> None:
        """Merge a batch; one that was cut off or merged before can be merged again."""
        days = last_change_of_day(changes).withColumn("bucket", F.pmod(F.hash("customer_id"), F.lit(self.buckets)))
        days = materialize(days)
        # A folder of its own keeps the columns known while no customer is stored.
        with_versions(days.where("false")).drop("bucket").write.mode("ignore").parquet(f"{self.path}/bucket=-1")
        touched = [r["bucket"] for r in days.select("bucket").distinct().collect()]
        before = self._stored().where(F.col("bucket").isin(touched)).select(days.columns)
        merged = before.unionByName(days).groupBy("customer_id", "day", "bucket").agg(F.max(F.struct(*CHANGE)).alias("v"))
        rebuilt = materialize(with_versions(merged.select("customer_id", "day", "v.*", "bucket")))
        rebuilt.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.path)

    def current(self) -> DataFrame:
        """All versions as of the last merged batch."""
        return versions(self._stored())


def profile_versions(changes: DataFrame) -> DataFrame:
    """All versions of a whole change log."""
    return versions(with_versions(last_change_of_day(changes)))


def customer_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated versions of each customer's segment and newsletter choice."""
    return profile_versions(read_table(spark, root, "customer_changes"))


def segment_revenue(changes: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, buyers and revenue per order month and the segment that each customer had on the order day.

    Orders are first summed per customer and day, so an account that places a
    large share of them takes part with one row a day.
    """
    latest = latest_orders(orders, "customer_id", "order_date", "order_status").where("order_status <> 'cancelled'").drop("order_status")
    value = lines.groupBy("order_id").agg(money_sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))
    ordered = latest.join(value, "order_id", "left").groupBy("customer_id", "order_date")
    days = ordered.agg(F.count(F.lit(1)).alias("orders"), money_sum("revenue").alias("revenue"))
    known = latest_before(days, profile_versions(changes), "customer_id", "order_date", "valid_from", ["customer_segment"])
    month = (F.year("order_date").alias("year"), F.month("order_date").alias("month"), "customer_segment")
    buyers = known.groupBy(*month, "customer_id").agg(F.sum("orders").alias("orders"), money_sum("revenue").alias("revenue"))
    totals = buyers.groupBy("year", "month", "customer_segment")
    return totals.agg(F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("buyers"), money_sum0("revenue").alias("revenue"))


def segment_revenue_at_order_date(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders, buyers and revenue per customer segment of the order day."""
    return segment_revenue(*(read_table(spark, root, t) for t in ("customer_changes", "shop_orders", "order_lines")))


PROFILE_VERSIONS_CTE = """
profile_days as (
  select customer_id, cast(changed_at as date) as day, customer_segment, newsletter
  from (select *, row_number() over (partition by customer_id, cast(changed_at as date)
          order by changed_at desc, change_id desc, customer_segment desc nulls last, newsletter desc nulls last) as rn
        from customer_changes) t
  where rn = 1),
profile_starts as (
  select * from (select *, row_number() over w = 1 or customer_segment is distinct from lag(customer_segment) over w
                        or newsletter is distinct from lag(newsletter) over w as starts
                 from profile_days window w as (partition by customer_id order by day)) t
  where starts),
profile_versions as (
  select customer_id, (row_number() over w)::int as version, day as valid_from, lead(day) over w as valid_to,
         customer_segment, newsletter, lead(day) over w is null as is_current
  from profile_starts window w as (partition by customer_id order by day))"""

CUSTOMER_PROFILE_HISTORY_SQL = with_ctes(PROFILE_VERSIONS_CTE) + "select * from profile_versions"

SEGMENT_REVENUE_AT_ORDER_DATE_SQL = with_ctes(RESOLVED_ORDERS_CTE, PROFILE_VERSIONS_CTE) + """
select year(o.order_date)::int as year, month(o.order_date)::int as month, v.customer_segment,
       count(*) as orders, count(distinct o.customer_id) as buyers, coalesce(sum(l.revenue), 0)::double as revenue
from resolved_orders o
left join profile_versions v on v.customer_id = o.customer_id and v.valid_from <= o.order_date
  and (v.valid_to is null or o.order_date < v.valid_to)
left join (select order_id, sum(quantity * unit_price) as revenue from order_lines group by order_id) l on l.order_id = o.order_id
where o.order_status <> 'cancelled'
group by all
"""
