with cleaned as (
    select * from retail_lines
    where (invoice is null or not starts_with(invoice, 'C'))
      and quantity > 0 and price > 0 and not isnan(price)
      and description is not null and invoice_ts is not null),
cats as (
    select description, category, priority from (
        select d.description, r.category, r.priority,
               row_number() over (partition by d.description order by r.priority, r.category) as rn
        from (select distinct description from cleaned) d
        join category_rules r on contains(lower(d.description), r.keyword))
    where rn = 1),
daily as (
    select category as product, cast(invoice_ts as date) as date, sum(quantity) as demand,
           avg(price) as price
    from cleaned join cats using (description) group by category, cast(invoice_ts as date)),
bounds as (select min(date) as lo, max(date) as hi from daily),
grid as (select p.product, cast(unnest(generate_series(b.lo, b.hi, interval 1 day)) as date) as date
         from (select distinct product from daily) p, bounds b),
dense as (
    select g.product, g.date, coalesce(d.demand, 0) as demand, d.price
    from grid g left join daily d using (product, date)),
filled as (
    select *, coalesce(
        last_value(price ignore nulls) over (partition by product order by date
            rows between unbounded preceding and current row),
        first_value(price ignore nulls) over (partition by product order by date
            rows between current row and unbounded following)) as fp,
        avg(demand) over (partition by product) as mu,
        stddev_samp(demand) over (partition by product) as sd
    from dense)
select date, product, cast(demand as bigint) as demand, round_even(fp * 100, 0) / 100 as price,
       cast(coalesce(case when demand > mu + 2 * sd then 1 else 0 end, 0) as integer) as promotion,
       cast(isodow(date) - 1 as integer) as day_of_week, cast(month(date) as integer) as month,
       cast(case when isodow(date) >= 6 then 1 else 0 end as integer) as is_weekend
from filled
