select invoice, stock_code, description, quantity, invoice_ts,
       case when isnan(price) then null else price end as price, customer_id, country, sheet
from retail_lines
