with cleaned as (
    select * from retail_lines
    where (invoice is null or not starts_with(invoice, 'C'))
      and quantity > 0 and price > 0 and not isnan(price)
      and description is not null and invoice_ts is not null),
cats as (
    select description, category, priority from (
        select d.description, r.category, r.priority,
               row_number() over (partition by d.description order by r.priority, r.category) as rn
        from (select distinct description from cleaned) d
        join category_rules r on contains(lower(d.description), r.keyword))
    where rn = 1)
select description, category, priority from (
    select d.description, r.category, r.priority,
           row_number() over (partition by d.description order by r.priority, r.category) as rn
    from (select distinct description from retail_lines where description is not null) d
    join category_rules r on contains(lower(d.description), r.keyword))
where rn = 1
