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
pairs as (
    select a.product, a.date, a.prediction as a, b.prediction as b, greatest(a.actual, b.actual) as y
    from clean a join clean b on a.product = b.product and a.date = b.date
    where a.model = 'gbt' and b.model = 'additive'),
w as (select product, alpha from (
        select *, row_number() over (partition by product
               order by saved_at desc, trained_through desc, alpha desc) as rn
        from blend_weights) where rn = 1)
select p.product, p.date, p.y as actual, coalesce(w.alpha, 0.5) as alpha,
       greatest(coalesce(w.alpha, 0.5) * p.a + (1 - coalesce(w.alpha, 0.5)) * p.b, 0.0) as prediction
from pairs p left join w using (product)
