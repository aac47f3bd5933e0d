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
feat as (
    select product, date, coalesce(demand, 0) as demand, coalesce(price, 0) as price,
           coalesce(promotion, 0) as promotion, day_of_week, month, is_weekend,
           cast(year(date) as integer) as year, cast(quarter(date) as integer) as quarter,
           cast(day(date) as integer) as day_of_month, cast(weekofyear(date) as integer) as week_of_year,
           cast(case when day(date) = 1 then 1 else 0 end as integer) as is_month_start,
           cast(case when date = last_day(date) then 1 else 0 end as integer) as is_month_end,
           cast(case when (month(date) = 12 and day(date) >= 15) or (month(date) = 11 and day(date) >= 24)
                       or (month(date) = 1 and day(date) <= 3) then 1 else 0 end as integer) as is_holiday,
           cast(coalesce(lag(demand, 1) over w, 0) as double) as lag_1,
           cast(coalesce(lag(demand, 3) over w, 0) as double) as lag_3,
           cast(coalesce(lag(demand, 7) over w, 0) as double) as lag_7,
           cast(coalesce(lag(demand, 14) over w, 0) as double) as lag_14,
           cast(coalesce(lag(demand, 30) over w, 0) as double) as lag_30,
           coalesce(avg(demand) over (w rows between 7 preceding and 1 preceding), 0) as rolling_mean_7,
           coalesce(stddev_samp(demand) over (w rows between 7 preceding and 1 preceding), 0) as rolling_std_7,
           coalesce(avg(demand) over (w rows between 14 preceding and 1 preceding), 0) as rolling_mean_14,
           coalesce(stddev_samp(demand) over (w rows between 14 preceding and 1 preceding), 0) as rolling_std_14,
           coalesce(avg(demand) over (w rows between 30 preceding and 1 preceding), 0) as rolling_mean_30,
           coalesce(stddev_samp(demand) over (w rows between 30 preceding and 1 preceding), 0) as rolling_std_30,
           coalesce(avg(demand) over (w rows between unbounded preceding and 1 preceding), 0) as expanding_mean,
           cast(case when date <= max(date) over (partition by product) - interval 90 day
                then 1 else 0 end as integer) as is_train
    from panel
    window w as (partition by product order by date))
select * from feat
