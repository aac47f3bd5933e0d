with recursive clean_ as (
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
d as (
    select product, date, prediction,
           row_number() over (partition by product order by date) as rn,
           count(*) over (partition by product) as n,
           7 * avg(prediction) over (partition by product) as t,
           min(date) over (partition by product) as first_date,
           max(date) over (partition by product) as last_date
    from best_fc),
r as (
    select product, rn, date,
           case when prediction >= t then 0.0 else prediction end as c,
           case when prediction >= t then date else first_date end as prev,
           prediction >= t as shipped, prediction as amount,
           datediff('day', first_date, date) as gap,
           case when prediction > 1.5 * t then 'High' else 'Normal' end as prio
    from d where rn = 1
    union all
    select d.product, d.rn, d.date,
           case when r.c + d.prediction >= d.t then 0.0 else r.c + d.prediction end,
           case when r.c + d.prediction >= d.t then d.date else r.prev end,
           r.c + d.prediction >= d.t, r.c + d.prediction,
           datediff('day', r.prev, d.date),
           case when r.c + d.prediction > 1.5 * d.t then 'High' else 'Normal' end
    from r join d on d.product = r.product and d.rn = r.rn + 1),
ships as (
    select product, date as ship_date, amount, gap, prio from r where shipped
    union all
    select r.product, r.date, r.c, datediff('day', r.prev, r.date), 'Normal'
    from r join (select product, max(rn) as mrn from d group by product) m
      on r.product = m.product and r.rn = m.mrn
    where r.c > 0),
plan as (
    select product, ship_date, cast(ship_date + interval 7 day as date) as delivery_date,
           cast(round_even(amount, 0) as bigint) as quantity,
           cast(gap as integer) as days_since_last_shipment, prio as priority
    from ships)
select * from plan
