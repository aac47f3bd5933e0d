select product, date, demand, case when isnan(price) then null else price end as price, promotion,
       cast(isodow(date) - 1 as integer) as day_of_week, cast(month(date) as integer) as month,
       cast(case when isodow(date) >= 6 then 1 else 0 end as integer) as is_weekend, loaded_at
from daily_demand
