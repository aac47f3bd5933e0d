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
demand as (
    select product, sum(prediction) as total_demand, avg(prediction) as mean_demand,
           max(prediction) as peak, stddev_pop(prediction) as std
    from best_fc group by product),
dint as (
    select product, total_demand,
           sum(total_demand) over (order by total_demand desc, product
                                   rows between unbounded preceding and current row) as d_hi
    from demand where total_demand > 0),
cint as (
    select warehouse, capacity, distance_km,
           sum(capacity) over (order by distance_km, warehouse
                               rows between unbounded preceding and current row) as c_hi
    from warehouses where capacity > 0),
alloc_raw as (
    select d.product, d.total_demand, c.warehouse, c.capacity, c.distance_km,
           least(d.d_hi, c.c_hi) - greatest(d.d_hi - d.total_demand, c.c_hi - c.capacity) as units,
           least(d.d_hi, c.c_hi) - (c.c_hi - c.capacity) as fill
    from dint d join cint c
      on d.d_hi - d.total_demand < c.c_hi and c.c_hi - c.capacity < d.d_hi),
alloc as (
    select product, warehouse, cast(round_even(units, 0) as bigint) as allocated_units,
           distance_km as warehouse_distance_km,
           round_even(units * distance_km * 0.05 * 100, 0) / 100 as shipping_cost,
           round_even(100 * fill / capacity * 10, 0) / 10 as capacity_utilization
    from alloc_raw where units > 0)
select * from alloc
