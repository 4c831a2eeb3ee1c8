WITH asked AS (
    SELECT DISTINCT request_id, account_id AS user_id, item_id AS product_id
    FROM list_requests WHERE item_id IS NOT NULL
),
weighed AS (
    SELECT a.*, m.feature, mean_weight, coalesce(weight, 0) - mean_weight AS attribution, weight
    FROM asked a CROSS JOIN logistic_means m
    LEFT JOIN user_values u ON u.user_id = a.user_id AND u.feature = m.feature
    LEFT JOIN product_values p ON p.product_id = a.product_id AND p.feature = m.feature
    LEFT JOIN weights w
        ON w.feature = m.feature AND w.feature_value = coalesce(u.feature_value, p.feature_value)
),
summed AS (
    SELECT request_id, user_id, product_id, (FROM intercept) + sum(mean_weight) AS baseline,
           (FROM intercept) + coalesce(sum(weight), 0) AS margin,
           list(struct_pack(feature, attribution) ORDER BY abs(attribution) DESC, feature) AS ordered
    FROM weighed GROUP BY request_id, user_id, product_id
)
SELECT request_id, user_id, product_id, (margin > 0)::BIGINT AS predicted_target_interaction,
       1 / (1 + exp(-margin)) AS probability, baseline, margin, ordered[:10] AS attributions
FROM summed
