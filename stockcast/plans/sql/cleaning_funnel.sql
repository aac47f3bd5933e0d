with s as (
    select count(*) as raw,
           count(*) filter (where invoice is null or not starts_with(invoice, 'C')) as nc,
           count(*) filter (where (invoice is null or not starts_with(invoice, 'C'))
                              and quantity > 0 and price > 0 and not isnan(price)) as pos,
           count(*) filter (where (invoice is null or not starts_with(invoice, 'C'))
                              and quantity > 0 and price > 0 and not isnan(price)
                              and description is not null and invoice_ts is not null) as comp
    from retail_lines),
cleaned as (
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
    where rn = 1),
c as (select count(*) as categorized from cleaned join cats using (description)),
st as (
    select 1 as stage_order, 'raw' as stage, raw as rows from s
    union all select 2, 'no_cancellation', nc from s
    union all select 3, 'positive', pos from s
    union all select 4, 'complete', comp from s
    union all select 5, 'categorized', categorized from c)
select cast(stage_order as integer) as stage_order, stage, cast(rows as bigint) as rows,
       cast(coalesce(lag(rows) over (order by stage_order) - rows, 0) as bigint) as dropped
from st
