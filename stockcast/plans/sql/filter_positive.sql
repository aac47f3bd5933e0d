select * from retail_lines
where quantity > 0 and price > 0 and not isnan(price)
