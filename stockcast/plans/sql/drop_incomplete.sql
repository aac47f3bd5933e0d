select * from retail_lines
where description is not null and invoice_ts is not null
