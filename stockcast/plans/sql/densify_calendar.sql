with rows_ as (
    select product, date, loaded_at, demand,
           case when isnan(price) then null else price end as price, promotion
    from daily_demand),
latest_ as (
    select *, max(loaded_at) over (partition by product, date) as newest from rows_),
panel as (
    select product, date, max(demand) as demand, max(price) as price,
           max(promotion) as promotion,
           cast(isodow(date) - 1 as integer) as day_of_week,
           cast(month(date) as integer) as month,
           cast(case when isodow(date) >= 6 then 1 else 0 end as integer) as is_weekend,
           max(loaded_at) as loaded_at
    from latest_ where loaded_at = newest group by product, date),
bounds as (select min(date) as lo, max(date) as hi from panel),
grid as (select p.product, cast(unnest(generate_series(b.lo, b.hi, interval 1 day)) as date) as date
         from (select distinct product from panel) p, bounds b),
dense as (select g.product, g.date, p.demand, p.price from grid g left join panel p using (product, date))
select product, date, cast(coalesce(demand, 0) as bigint) as demand,
       coalesce(last_value(price ignore nulls) over (partition by product order by date
                    rows between unbounded preceding and current row),
                first_value(price ignore nulls) over (partition by product order by date
                    rows between current row and unbounded following)) as price
from dense
