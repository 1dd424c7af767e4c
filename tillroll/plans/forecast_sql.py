"""DuckDB reference SQL for the forecast preparation, with the default dates.

The CTEs chain like the Spark jobs: resolved store-days, the dense
calendar, trend scale, seasonal levels, expected values and targets.
"""

from tillroll.plans.star import RESOLVED_DAILY_REVENUE_CTE

DENSE_CTES = RESOLVED_DAILY_REVENUE_CTE + """
, first_days as (select store_id, min("Date") as first from resolved_daily group by store_id)
, spine as (select store_id, cast(unnest(generate_series(first::timestamp, timestamp '2024-07-01', interval 1 day)) as date) as "Date"
            from first_days)
, dense as (select s.store_id, s."Date", r.Revenue, r.COGS,
                   (s."Date" <= date '2022-12-31' and r.Revenue is not null) as is_train,
                   (s."Date" between date '2023-01-01' and date '2024-07-01') as is_horizon
            from spine s left join resolved_daily r on s.store_id = r.store_id and s."Date" = r."Date")"""

TREND_CTES = DENSE_CTES + """
, yearly as (select store_id, year("Date") as yr, avg(Revenue) as yr_r, avg(COGS) as yr_c from dense where is_train group by 1, 2)
, latest_year as (select store_id, max(yr) as L from yearly group by 1)
, base as (select y.store_id, y.yr_r as base_r, y.yr_c as base_c from yearly y
           join latest_year l on y.store_id = l.store_id and y.yr = l.L)
, months as (select distinct store_id, year("Date")::int as year, month("Date")::int as month from dense)
, trend as (select m.store_id, m.year, m.month,
                   case when m.year = 2023 and m.month <= 6 then 1.24 when m.year = 2023 then 1.32
                        when m.year = 2024 and m.month <= 6 then 1.24 * 1.02 when m.year = 2024 then 1.32 * 1.05
                        else coalesce(y.yr_r / nullif(b.base_r, 0), 1.0) end as rts,
                   case when m.year = 2023 and m.month <= 6 then 1.24 when m.year = 2023 then 1.32
                        when m.year = 2024 and m.month <= 6 then 1.24 * 1.02 when m.year = 2024 then 1.32 * 1.05
                        else coalesce(y.yr_c / nullif(b.base_c, 0), 1.0) end as cts
            from months m left join yearly y on m.store_id = y.store_id and m.year = y.yr
            left join base b on m.store_id = b.store_id)"""

SEASONAL_CTES = TREND_CTES + """
, norm as (select d.store_id, d."Date", d.Revenue / t.rts as nr, d.COGS / t.cts as nc
           from dense d join trend t on d.store_id = t.store_id and year(d."Date") = t.year and month(d."Date") = t.month
           where d.is_train)
, smd as (select store_id, month("Date")::int as month, (isodow("Date") - 1)::int as dayofweek,
                 avg(nr) as seasonal_rev, avg(nc) as seasonal_cogs from norm group by 1, 2, 3)
, doy_raw as (select store_id, dayofyear("Date")::int as dayofyear, avg(nr) as r, avg(nc) as c from norm group by 1, 2)
, sdoy as (select store_id, dayofyear,
                  avg(r) over (partition by store_id order by dayofyear rows between 3 preceding and 3 following) as doy_rev,
                  avg(c) over (partition by store_id order by dayofyear rows between 3 preceding and 3 following) as doy_cogs
           from doy_raw)"""

EXPECTED_CTES = SEASONAL_CTES + """
, joined as (select d.store_id, d."Date", s.seasonal_rev, s.seasonal_cogs, y.doy_rev, y.doy_cogs
             from dense d
             left join smd s on d.store_id = s.store_id and month(d."Date") = s.month and isodow(d."Date") - 1 = s.dayofweek
             left join sdoy y on d.store_id = y.store_id and dayofyear(d."Date") = y.dayofyear)
, filled as (select store_id, "Date",
    coalesce(last_value(seasonal_rev ignore nulls) over fwd, first_value(seasonal_rev ignore nulls) over bwd) as seasonal_rev,
    coalesce(last_value(seasonal_cogs ignore nulls) over fwd, first_value(seasonal_cogs ignore nulls) over bwd) as seasonal_cogs,
    coalesce(last_value(doy_rev ignore nulls) over fwd, first_value(doy_rev ignore nulls) over bwd) as doy_rev,
    coalesce(last_value(doy_cogs ignore nulls) over fwd, first_value(doy_cogs ignore nulls) over bwd) as doy_cogs
  from joined
  window fwd as (partition by store_id order by "Date" rows between unbounded preceding and current row),
         bwd as (partition by store_id order by "Date" rows between current row and unbounded following))
, expected as (select f.store_id, f."Date", 0.6 * seasonal_rev + 0.4 * doy_rev as blended_rev,
                      0.6 * seasonal_cogs + 0.4 * doy_cogs as blended_cogs,
                      (0.6 * seasonal_rev + 0.4 * doy_rev) * t.rts as expected_revenue,
                      (0.6 * seasonal_cogs + 0.4 * doy_cogs) * t.cts as expected_cogs
               from filled f join trend t on f.store_id = t.store_id and year(f."Date") = t.year and month(f."Date") = t.month)
, residual as (select d.store_id, d."Date",
      case when (d.Revenue + 1e-6) / (e.expected_revenue + 1e-6) > 0 then ln((d.Revenue + 1e-6) / (e.expected_revenue + 1e-6)) end as log_rev_ratio,
      case when (d.COGS + 1e-6) / (e.expected_cogs + 1e-6) > 0 then ln((d.COGS + 1e-6) / (e.expected_cogs + 1e-6)) end as log_cogs_ratio,
      d.COGS / (d.Revenue + 1e-6) as cogs_ratio
  from dense d left join expected e on d.store_id = e.store_id and d."Date" = e."Date" where d.is_train)
, bounds_raw as (select store_id, month("Date")::int as month, quantile_cont(COGS / (Revenue + 1e-6), 0.02) as lo,
                        quantile_cont(COGS / (Revenue + 1e-6), 0.98) as hi
                 from dense where is_train and COGS is not null group by 1, 2)
, bounds as (select g.store_id, g.month, coalesce(b.lo, 0.55) as lo, coalesce(b.hi, 1.10) as hi, b.lo is not null as has_data
             from (select distinct store_id, unnest(range(1, 13))::int as month from dense) g
             left join bounds_raw b on g.store_id = b.store_id and g.month = b.month)"""


def _sql(ctes: str, body: str) -> str:
    return "with " + ctes + "\n" + body


REVENUE_DENSIFY_SQL = _sql(DENSE_CTES, "select * from dense")

CALENDAR_FEATURES_SQL = """
with c as (select cast(unnest(generate_series((select min("Date") from daily_revenue)::timestamp, timestamp '2024-07-01',
                  interval 1 day)) as date) as d)
select d as "Date", year(d)::int as year, month(d)::int as month, day(d)::int as day, dayofyear(d)::int as dayofyear,
       (isodow(d) - 1)::int as dayofweek, week(d)::int as weekofyear, ((month(d) + 2) // 3)::int as quarter,
       (isodow(d) - 1 >= 5)::int as is_weekend, (day(d) in (1, 2, 5, 15, 25, 30))::int as is_payday,
       ((month(d) * 100 + day(d)) in (101, 430, 501, 902, 1225, 1231))::int as is_holiday,
       sin(2 * pi() * dayofyear(d) / 365.25) as sin_1, cos(2 * pi() * dayofyear(d) / 365.25) as cos_1,
       sin(2 * pi() * dayofyear(d) / 182.625) as sin_2, cos(2 * pi() * dayofyear(d) / 182.625) as cos_2,
       sin(2 * pi() * (isodow(d) - 1) / 7) as sin_dow, cos(2 * pi() * (isodow(d) - 1) / 7) as cos_dow
from c
"""

TREND_SCALE_SQL = _sql(TREND_CTES, "select store_id, year, month, rts::double as rts, cts::double as cts from trend")

SEASONAL_MONTH_DOW_SQL = _sql(SEASONAL_CTES, "select * from smd")

SEASONAL_DAY_OF_YEAR_SQL = _sql(SEASONAL_CTES, "select * from sdoy")

EXPECTED_VALUES_SQL = _sql(EXPECTED_CTES, "select * from expected")

RESIDUAL_TARGET_SQL = _sql(EXPECTED_CTES, "select * from residual")

MARGIN_BOUNDS_SQL = _sql(EXPECTED_CTES, "select * from bounds")

LAG_FEATURES_SQL = _sql(DENSE_CTES, """
select store_id, "Date",
       lag(Revenue, 7) over w as rev_lag_7, lag(Revenue, 14) over w as rev_lag_14,
       lag(Revenue, 28) over w as rev_lag_28, lag(Revenue, 364) over w as rev_lag_364,
       lag(COGS, 7) over w as cogs_lag_7, lag(COGS, 14) over w as cogs_lag_14,
       lag(COGS, 28) over w as cogs_lag_28, lag(COGS, 364) over w as cogs_lag_364
from dense window w as (partition by store_id order by "Date")
""")

ROLLING_FEATURES_SQL = _sql(DENSE_CTES, """
select store_id, "Date",
       avg(Revenue) over w7 as rev_roll_mean_7, avg(Revenue) over w14 as rev_roll_mean_14, avg(Revenue) over w30 as rev_roll_mean_30,
       coalesce(stddev_samp(Revenue) over w7, 0) as rev_roll_std_7, coalesce(stddev_samp(Revenue) over w14, 0) as rev_roll_std_14,
       coalesce(stddev_samp(Revenue) over w30, 0) as rev_roll_std_30
from dense
window w7 as (partition by store_id order by "Date" rows between 7 preceding and 1 preceding),
       w14 as (partition by store_id order by "Date" rows between 14 preceding and 1 preceding),
       w30 as (partition by store_id order by "Date" rows between 30 preceding and 1 preceding)
""")

INVERTED_MARGIN_DAYS_SQL = _sql(DENSE_CTES, """
select store_id, count(*) as train_days, sum(case when COGS >= Revenue then 1 else 0 end)::bigint as inverted_days,
       sum(case when COGS >= Revenue then 1 else 0 end)::double / count(*) as inverted_share
from dense where is_train group by store_id
""")

SEASONAL_BASELINE_FORECAST_SQL = _sql(EXPECTED_CTES, """
, r as (select store_id, least(greatest(avg(cogs_ratio), 0.70), 0.95) as r from residual group by store_id)
, h as (select e.store_id, e."Date", greatest(e.expected_revenue, 0) as rev,
               0.7 * greatest(e.expected_cogs, 0) + 0.3 * greatest(e.expected_revenue, 0) * r.r as c, b.lo, b.hi
        from expected e join dense d on e.store_id = d.store_id and e."Date" = d."Date"
        left join r on e.store_id = r.store_id
        left join bounds b on e.store_id = b.store_id and month(e."Date") = b.month
        where d.is_horizon)
select store_id, "Date", round(rev::decimal(38, 8), 2)::double as Revenue,
       round(greatest(least(greatest(c, lo * rev), hi * rev), 0)::decimal(38, 8), 2)::double as COGS
from h
""")
