with clean_ as (
    select product, model, date, max(actual) as actual,
           max(case when isnan(prediction) then null else prediction end) as prediction,
           max(case when isnan(lower) then null else lower end) as lower,
           max(case when isnan(upper) then null else upper end) as upper
    from forecasts group by product, model, date),
clean as (
    select product, model, date, actual,
           case when prediction < 0 then 0.0 else prediction end as prediction, lower, upper
    from clean_ where prediction is not null),
metrics as (
    select product, model, count(*) as n,
           round_even(avg(abs(actual - prediction)) * 100, 0) / 100 as mae,
           round_even(sqrt(avg((actual - prediction) ^ 2)) * 100, 0) / 100 as rmse,
           round_even(coalesce(100 * avg(case when actual <> 0
                then abs(actual - prediction) / abs(actual) end), 0) * 100, 0) / 100 as mape,
           case when count(*) < 2 then null
                when sum((actual - a_mean) ^ 2) = 0 then
                     case when sum((actual - prediction) ^ 2) = 0 then 1.0 else 0.0 end
                else round_even((1 - sum((actual - prediction) ^ 2)
                                 / sum((actual - a_mean) ^ 2)) * 10000, 0) / 10000 end as r2
    from (select *, avg(actual) over (partition by product, model) as a_mean from clean)
    group by product, model),
board as (
    select product, model,
           cast(row_number() over (partition by product order by rmse nulls last,
                case model when 'sarima' then 0 when 'additive' then 1 when 'gbt' then 2
                           when 'lstm' then 3 when 'blend' then 4 else 5 end, model) as integer) as rank,
           mae, rmse, mape, r2
    from metrics),
best as (select product, model from board where rank = 1),
best_fc as (select c.product, c.model, c.date, c.actual, c.prediction
            from clean c join best b on c.product = b.product and c.model = b.model),
policy_ as (
    select product, model, avg(prediction) as m, stddev_pop(prediction) as s
    from best_fc group by product, model),
p1 as (select *, 365 * m as dd,
              case when 365 * m > 0 then round_even(sqrt(2 * 365 * m * 50 / 2.5), 0) else 0 end as eoq,
              round_even(1.644853627 * s * sqrt(7), 0) as ss
       from policy_),
p2 as (select *, case when eoq > 0 then round_even(dd / eoq, 0) else 0 end as orders,
              case when m > 0 then round_even(eoq / m, 0) else 0 end as days
       from p1),
policy as (
    select product, model, round_even(m * 10, 0) / 10 as avg_daily_demand,
           round_even(s * 10, 0) / 10 as demand_std,
           cast(round_even(dd, 0) as bigint) as annual_demand, cast(eoq as bigint) as eoq,
           cast(ss as bigint) as safety_stock, cast(round_even(m * 7 + ss, 0) as bigint) as reorder_point,
           cast(orders as bigint) as orders_per_year, cast(days as bigint) as days_of_supply,
           round_even(orders * 50 * 100, 0) / 100 as annual_ordering_cost,
           round_even(eoq / 2 * 2.5 * 100, 0) / 100 as annual_holding_cost,
           round_even((orders * 50 + eoq / 2 * 2.5) * 100, 0) / 100 as total_annual_cost,
           7 as lead_time_days, 0.95 as service_level
    from p2),
rows_ as (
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
c as (select product, sum(total_value) over (order by total_value desc, product
                          rows between unbounded preceding and current row) as run,
             sum(total_value) over () as total from v),
abc as (select product, case when total = 0 then 'C' when 100 * run / total <= 80 then 'A'
                             when 100 * run / total <= 95 then 'B' else 'C' end as abc_class from c)
select coalesce(p.product, a.product) as product, a.abc_class, p.model, p.eoq, p.safety_stock,
       p.reorder_point, p.total_annual_cost
from policy p full outer join abc a on p.product = a.product
