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
policy_ as (
    select product, model, avg(prediction) as m, stddev_pop(prediction) as s
    from clean group by product, model),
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
    from p2)
select * from policy
