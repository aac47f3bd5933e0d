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
dates as (select product, date, max(actual) as actual from clean group by product, date),
firsts as (select product, model, min(date) as first_date, arg_min(prediction, date) as first_prediction
           from clean group by product, model)
select c.product, c.model, c.date, d.actual, c.prediction, 0 as padded
from clean c join dates d using (product, date)
union all
select f.product, f.model, d.date, d.actual, f.first_prediction, 1
from firsts f join dates d on d.product = f.product and d.date < f.first_date
