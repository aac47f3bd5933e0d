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
grid as (select i / 100.0 as alpha from range(0, 101) t(i)),
sse as (select p.product, g.alpha, sum((p.y - (g.alpha * p.a + (1 - g.alpha) * p.b)) ^ 2) as s,
               count(*) as n
        from pairs p, grid g group by p.product, g.alpha)
select product, alpha, sqrt(s / n) as rmse, cast(n as bigint) as n from (
    select *, row_number() over (partition by product order by s, alpha) as rn from sse)
where rn = 1
