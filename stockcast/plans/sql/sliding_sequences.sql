with rows_ as (
    select product, date, loaded_at, demand,
           case when isnan(price) then null else price end as price, promotion
    from daily_demand),
latest_ as (
    select *, max(loaded_at) over (partition by product, date) as newest from rows_),
panel as (
    select product, date, max(demand) as demand, max(price) as price,
           max(promotion) as promotion,
           cast(isodow(date) - 1 as integer) as day_of_week,
           cast(month(date) as integer) as month,
           cast(case when isodow(date) >= 6 then 1 else 0 end as integer) as is_weekend,
           max(loaded_at) as loaded_at
    from latest_ where loaded_at = newest group by product, date),
split as (
    select *, date <= max(date) over (partition by product) - interval 90 day as is_train from panel),
mm as (
    select product, date, demand,
           cast(min(case when is_train then demand end) over (partition by product) as double) as lo,
           cast(max(case when is_train then demand end) over (partition by product) as double) as hi
    from split),
scaled as (
    select product, date, demand, lo, hi,
           (demand - lo) / case when hi = lo then 1.0 else hi - lo end as scaled
    from mm),
win as (
    select product, date, scaled as label,
           list(scaled) over w as "window", count(scaled) over w as n_ok,
           count(*) over w as n_rows
    from scaled
    window w as (partition by product order by date rows between 30 preceding and 1 preceding))
select product, date, "window", label from win
where n_ok = 30 and n_rows = 30 and label is not null
