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
f as (select *, case when contains(feature, 'lag') then 'Lag Features'
                     when contains(feature, 'rolling') or contains(feature, 'expanding') then 'Rolling Stats'
                     when feature in ('day_of_week', 'month', 'is_weekend', 'year', 'quarter',
                                      'day_of_month', 'week_of_year', 'is_month_start',
                                      'is_month_end', 'is_holiday') then 'Temporal'
                     when feature in ('price', 'promotion') then 'Business'
                     else 'Other' end as family
      from imp)
select product, model, family, sum(importance) as importance, cast(count(*) as bigint) as n_features
from f group by product, model, family
