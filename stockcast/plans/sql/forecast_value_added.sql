with rows_ as (
    select product, model, date, max(actual) as actual,
           max(case when isnan(prediction) then null else prediction end) as prediction
    from forecasts group by product, model, date),
latest_ as (
    select *, max(loaded_at) over (partition by product, date) as newest from daily_demand),
panel as (
    select product, date, max(demand) as demand from latest_ where loaded_at = newest group by product, date),
errors as (
    select r.product, r.model, count(*) as n, sqrt(avg((r.actual - greatest(r.prediction, 0)) ^ 2)) as rmse,
           sqrt(avg((r.actual - greatest(p.demand, 0)) ^ 2)) as naive_rmse
    from rows_ r join panel p on r.product = p.product and r.date = p.date + 7
    where r.prediction is not null and p.demand is not null group by r.product, r.model)
select product, model, n, rmse, naive_rmse, case when naive_rmse <> 0 then 1 - rmse / naive_rmse end as skill
from errors
