WITH lookup AS (SELECT map(list([feature, feature_value]), list(weight)) AS w FROM logistic_weights),
account_versions AS (
    SELECT DISTINCT a.account_id AS user_id,
           list_sum([w[['intercept', 'all']], u.weight, w[['user_occupation', a.occupation]],
                     w[['user_loyalty_tier', a.loyalty_tier_id]],
                     w[['user_account_type', a.account_type]],
                     w[['user_sales_channel', h.sales_channel]],
                     w[['user_ua_device', h.ua_device]]]) AS user_term
    FROM accounts a CROSS JOIN lookup
    LEFT JOIN habits h ON h.user_id = a.account_id
    LEFT JOIN logistic_user_weights u ON u.user_id = a.account_id
),
product_versions AS (
    SELECT DISTINCT item_id AS product_id,
           list_sum([0, w[['product_id', item_id]], w[['product_category', category]],
                     w[['product_type', item_type]], w[['product_finish', finish]],
                     w[['product_print_size', print_size]]]) AS product_term
    FROM (SELECT DISTINCT item_id, category, item_type, finish, print_size FROM invoice_items)
    CROSS JOIN lookup
)
SELECT user_id, product_id, max(1 / (1 + exp(-(user_term + product_term)))) AS best_likelihood
FROM pairs JOIN account_versions USING (user_id) JOIN product_versions USING (product_id)
WHERE NOT is_bought
GROUP BY ALL
