"""Stock transfers: which warehouses pass spare stock to those that lack it, and what must be bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators.ranking import with_constant
from tillroll.sources.tables import read_table

DEMAND_MONTHS = 12


def spare_stock(snapshots: DataFrame) -> DataFrame:
    """Per product and warehouse at the latest snapshot date, stock less one month's demand (below 0: what it lacks).

    The demand is the mean of the last year's months that have a snapshot, rounded up.
    """
    month = F.trunc("snapshot_date", "month")
    dated = with_constant(snapshots, snapshots.agg(F.max("snapshot_date").alias("latest")))
    recent = dated.where(month >= F.add_months(F.trunc("latest", "month"), 1 - DEMAND_MONTHS)).distinct()
    pairs = recent.groupBy("product_id", "warehouse_id").agg(
        F.sum(F.when(F.col("snapshot_date") == F.col("latest"), F.col("stock_on_hand"))).alias("stock"),
        F.ceil(F.sum("units_sold") / F.size(F.collect_set(month))).alias("need"),
    )
    return pairs.where("stock is not null").select("product_id", "warehouse_id", (F.col("stock") - F.col("need")).alias("spare"))


def transfers(spare: DataFrame) -> DataFrame:
    """Units that each warehouse passes to each other, both served in ascending order; a null source is a purchase.

    Spare and lacking units of a product are laid side by side on two lines.
    Wherever a warehouse ends on either line, a transfer ends, so warehouses
    need not be compared in pairs.
    """
    gives = F.col("spare") > 0
    upto = Window.partitionBy("product_id", gives).orderBy("warehouse_id")
    ends = spare.where("spare <> 0").select(
        "product_id",
        F.when(gives, F.col("warehouse_id")).alias("giver"),
        F.when(~gives, F.col("warehouse_id")).alias("taker"),
        F.sum(F.abs("spare")).over(upto).alias("end"),
    )
    backwards = Window.partitionBy("product_id").orderBy(F.desc("end"), "giver")
    here = lambda side: F.last(side, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    units = F.col("end") - F.lead("end", 1, 0).over(backwards)
    plan = ends.select("product_id", here("giver").alias("from_warehouse"), here("taker").alias("to_warehouse"), units.alias("units"))
    return plan.where("units > 0 and to_warehouse is not null")


def stock_transfer_plan(spark: SparkSession, root: str) -> DataFrame:
    """Transfers and purchases that cover one month's demand in every warehouse."""
    return transfers(spare_stock(read_table(spark, root, "inventory_snapshots")))


STOCK_TRANSFER_PLAN_SQL = """
with latest as (select max(snapshot_date) as day from inventory_snapshots)
, s as (select distinct i.* from inventory_snapshots i)
, p as (select product_id, warehouse_id, sum(stock_on_hand) filter (where snapshot_date = day) as stock,
               ceil(sum(units_sold) / count(distinct date_trunc('month', snapshot_date))) as need
        from s cross join latest where date_trunc('month', snapshot_date) > date_trunc('month', day) - interval 12 month
        group by all having stock is not null)
, g as (select *, stock - need as units, sum(stock - need) over (partition by product_id order by warehouse_id) as upto from p where stock > need)
, t as (select *, need - stock as units, sum(need - stock) over (partition by product_id order by warehouse_id) as upto from p where need > stock)
, moved as (select g.product_id, g.warehouse_id as giver, t.warehouse_id as taker,
                   least(g.upto, t.upto) - greatest(g.upto - g.units, t.upto - t.units) as units
            from g join t on g.product_id = t.product_id where least(g.upto, t.upto) > greatest(g.upto - g.units, t.upto - t.units))
, got as (select product_id, taker, sum(units) as units from moved group by all)
select product_id::bigint as product_id, giver::bigint as from_warehouse, taker::bigint as to_warehouse, units::bigint as units from moved
union all
select t.product_id, null, t.warehouse_id, (t.units - coalesce(got.units, 0))::bigint
from t left join got on t.product_id = got.product_id and t.warehouse_id = got.taker where t.units > coalesce(got.units, 0)
"""
