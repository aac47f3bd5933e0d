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
g as (select product, model, count(*) as n_features,
             arg_max(feature, case when rank = 1 then 1 end) as top_feature,
             sum(importance) as total,
             coalesce(sum(importance) filter (where rank <= 3), 0) as top3,
             coalesce(sum(importance) filter (where rank <= 10), 0) as top10
      from ranking group by product, model)
select product, model, cast(n_features as bigint) as n_features, top_feature,
       case when total > 0 then round_even(100 * top3 / total * 100, 0) / 100 else 0.0 end as top3_share,
       case when total > 0 then round_even(100 * top10 / total * 100, 0) / 100 else 0.0 end as top10_share,
       case when total > 0 then 100 - round_even(100 * top10 / total * 100, 0) / 100 else 0.0 end
           as remainder_share
from g
