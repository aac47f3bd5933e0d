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
fp as (select product, arg_min(price, date) filter (where price is not null) as price
       from panel group by product),
td as (select product, sum(demand) as total_demand from panel group by product),
v as (select product, td.total_demand * fp.price as total_value from td join fp using (product)
      where td.total_demand * fp.price is not null),
c as (select product, total_value,
             sum(total_value) over (order by total_value desc, product
                                    rows between unbounded preceding and current row) as run,
             sum(total_value) over () as total,
             row_number() over (order by total_value desc, product) as value_rank
      from v)
select product, total_value,
       case when total = 0 then null else 100 * run / total end as cumulative_pct,
       case when total = 0 then 'C' when 100 * run / total <= 80 then 'A'
            when 100 * run / total <= 95 then 'B' else 'C' end as abc_class,
       cast(value_rank as bigint) as value_rank
from c
