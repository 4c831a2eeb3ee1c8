WITH trade AS (
    SELECT model, side, id, sum(interaction_score) AS units
    FROM (SELECT unnest(['user', 'product']) AS side, unnest([user_id, product_id]) AS id,
                 interaction_score FROM bought),
         (VALUES ('mf'), ('logistic')) models(model)
    GROUP BY ALL
),
known(model, side, id, is_known) AS (
    SELECT 'mf', 'user', user_id, true FROM mf_user_factors
    UNION ALL SELECT 'mf', 'product', product_id, true FROM mf_product_factors
    UNION ALL SELECT 'logistic', 'user', user_id, true FROM logistic_user_weights
    UNION ALL SELECT 'logistic', 'product', feature_value, true FROM weights WHERE feature = 'product_id'
)
SELECT model, side, count(units) AS active_ids, count(*) - count(is_known) AS missing_ids,
       count(*) - count(units) AS idle_ids,
       coalesce(sum(units) FILTER (is_known IS NULL), 0) / sum(units) AS missing_unit_share
FROM trade FULL JOIN known USING (model, side, id)
GROUP BY model, side
