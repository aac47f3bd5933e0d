with clean_ as (
    select product, model, date, max(actual) as actual,
           max(case when isnan(prediction) then null else prediction end) as prediction,
           max(case when isnan(lower) then null else lower end) as lower,
           max(case when isnan(upper) then null else upper end) as upper
    from forecasts group by product, model, date),
clean as (select * from clean_ where prediction is not null),
b as (select * from clean where lower is not null and upper is not null)
select product, model, cast(count(*) as bigint) as n,
       cast(count(*) filter (where actual >= lower and actual <= upper) as bigint) as n_inside,
       round_even(100.0 * count(*) filter (where actual >= lower and actual <= upper) / count(*) * 100, 0) / 100
           as coverage_pct,
       avg(upper - lower) as mean_width
from b group by product, model
