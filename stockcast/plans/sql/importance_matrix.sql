with imp as (
    select product, model, feature, max(importance) as importance
    from feature_importance group by product, model, feature),
ranking as (
    select product, model, feature, importance,
           cast(row_number() over (partition by product, model
                order by importance desc, feature) as integer) as rank,
           case when sum(importance) over (partition by product, model) = 0 then 0.0
                else round_even(100 * importance / sum(importance) over (partition by product, model)
                                * 100, 0) / 100 end as pct_of_total
    from imp),
g as (select * from imp where model = 'gbt')
select feature, product,
       case when max(importance) over (partition by product) <> 0
            then importance / max(importance) over (partition by product) end as relative
from g where (select count(distinct product) from g) >= 2
