select * from retail_lines
where invoice is null or not starts_with(invoice, 'C')
