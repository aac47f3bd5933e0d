select product, cast(count(*) as bigint) as n_rows, min(date) as first_date,
       max(date) as last_date
from daily_demand group by product
