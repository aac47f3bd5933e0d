with latest_ as (
    select *, max(loaded_at) over (partition by product, date) as newest from daily_demand),
known as (
    select product, date, max(demand) as demand, max(promotion) as promotion from latest_
    where loaded_at = newest group by product, date
    having max(demand) is not null and max(promotion) is not null),
numbered as (
    select *, row_number() over (partition by product order by date)
              - row_number() over (partition by product, promotion order by date) as run from known),
runs as (
    select product, run, min(date) as first_date, max(date) as last_date from numbered
    where promotion = 1 group by product, run),
days as (
    select r.product, r.first_date, r.last_date, n.date, n.demand,
           (select avg(k.demand) from known k
            where k.product = r.product and k.promotion = 0 and isodow(k.date) = isodow(n.date)
              and k.date >= r.first_date - 56 and k.date < r.first_date) as normal
    from runs r join numbered n on n.product = r.product and n.run = r.run and n.promotion = 1)
select product, first_date, last_date, count(*) as n_days, cast(sum(demand) as bigint) as demand,
       sum(normal) as normal_demand, case when sum(normal) <> 0 then sum(demand) / sum(normal) end as lift
from days where normal is not null group by product, first_date, last_date
