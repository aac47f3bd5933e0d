select product, alpha, trained_through, saved_at from (
    select *, row_number() over (partition by product
           order by saved_at desc, trained_through desc, alpha desc) as rn
    from blend_weights)
where rn = 1
