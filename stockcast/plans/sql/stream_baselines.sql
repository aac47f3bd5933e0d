select product, avg(demand) as avg_demand,
       avg(case when isnan(price) then null else price end) as avg_price,
       max(date) as last_date, cast(count(*) as bigint) as n_rows
from daily_demand group by product
