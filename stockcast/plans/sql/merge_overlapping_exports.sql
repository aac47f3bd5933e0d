with in_export as (select *, count(*) as copies from retail_lines group by all),
most as (select * exclude (sheet, copies), max(copies) as copies from in_export group by all)
select * exclude (copies, i) from (select *, unnest(range(copies)) as i from most)
