with cleaned as (
    select * from retail_lines
    where (invoice is null or not starts_with(invoice, 'C'))
      and quantity > 0 and price > 0 and not isnan(price)
      and description is not null and invoice_ts is not null),
daily as (
    select stock_code, cast(invoice_ts as date) as date, sum(quantity) as demand,
           avg(price) as price
    from cleaned group by stock_code, cast(invoice_ts as date)),
spans as (select stock_code, min(date) as lo, max(date) as hi from daily group by stock_code),
grid as (select stock_code, cast(unnest(generate_series(lo, hi, interval 1 day)) as date) as date
         from spans),
dense as (
    select g.stock_code, g.date, coalesce(d.demand, 0) as demand, d.price
    from grid g left join daily d using (stock_code, date)),
filled as (
    select *, coalesce(
        last_value(price ignore nulls) over (partition by stock_code order by date
            rows between unbounded preceding and current row),
        first_value(price ignore nulls) over (partition by stock_code order by date
            rows between current row and unbounded following)) as fp
    from dense)
select stock_code, date, cast(demand as bigint) as demand,
       round_even(fp * 100, 0) / 100 as price,
       cast(isodow(date) - 1 as integer) as day_of_week, cast(month(date) as integer) as month,
       cast(case when isodow(date) >= 6 then 1 else 0 end as integer) as is_weekend
from filled
