with k as (
    select product, date, count(*) as n from daily_demand group by product, date),
r as (
    select 'null_product' as rule, count(*) filter (where product is null) as v from daily_demand
    union all select 'null_date', count(*) filter (where date is null) from daily_demand
    union all select 'null_demand', count(*) filter (where demand is null) from daily_demand
    union all select 'null_price', count(*) filter (where price is null or isnan(price)) from daily_demand
    union all select 'null_promotion', count(*) filter (where promotion is null) from daily_demand
    union all select 'negative_demand', count(*) filter (where demand < 0) from daily_demand
    union all select 'nonpositive_price', count(*) filter (where price <= 0 and not isnan(price)) from daily_demand
    union all select 'bad_promotion', count(*) filter (where promotion is not null and promotion not in (0, 1)) from daily_demand
    union all select 'bad_calendar', count(*) filter (where day_of_week is distinct from isodow(date) - 1
        or month is distinct from month(date)
        or is_weekend is distinct from (case when isodow(date) >= 6 then 1 else 0 end)) from daily_demand
    union all select 'duplicate_key', coalesce(sum(n - 1), 0) from k)
select rule, cast(v as bigint) as violations,
       cast((select count(*) from daily_demand) as bigint) as total_rows from r
