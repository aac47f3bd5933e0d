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
b as (select product, avg(demand) as avg_demand, max(date) as last_date from panel group by product),
d as (select product, avg_demand,
             cast(unnest(generate_series(last_date + interval 1 day, last_date + interval 30 day,
                                         interval 1 day)) as date) as date
      from b where avg_demand is not null)
select product, date,
       cast(greatest(trunc(avg_demand
            * [0.7, 0.75, 0.85, 0.9, 0.95, 1.0, 1.0, 0.95, 1.05, 1.1, 1.3, 1.5][month(date)]
            * [0.95, 0.9, 0.88, 0.92, 1.05, 1.15, 1.1][isodow(date)]
            * case when isodow(date) >= 6 then 1.25 else 1.0 end
            * (1 + 0.0001 * datediff('day', date '2009-01-01', date))), 1) as bigint) as projected
from d
