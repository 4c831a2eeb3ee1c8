-- Tables that the other statements build on.
WITH purchases AS (
    SELECT i.account_id AS user_id, l.item_id AS product_id, l.quantity, i.date_created,
           l.effective_load_time AS line_loaded, i.effective_load_time AS invoice_loaded
    FROM invoice_items l JOIN invoices i USING (invoice_id)
    WHERE l.quantity > 0 AND i.account_id IS NOT NULL AND l.item_id IS NOT NULL
),
bought AS (
    SELECT user_id, product_id, sum(quantity)::BIGINT AS interaction_score
    FROM purchases GROUP BY ALL
),
account_rows AS (
    SELECT account_id AS user_id, min(occupation) AS occupation,
           min(loyalty_tier_id) AS loyalty_tier_id, min(account_type) AS account_type
    FROM accounts WHERE account_id IS NOT NULL GROUP BY ALL
),
habits AS (
    SELECT account_id AS user_id, min(sales_channel) AS sales_channel, min(ua_device) AS ua_device
    FROM invoices WHERE account_id IS NOT NULL GROUP BY ALL
),
product_rows AS (
    SELECT item_id AS product_id, min(product_name) AS product_name, min(category) AS category,
           min(item_type) AS item_type, min(finish) AS finish, min(print_size) AS print_size,
           min(description) AS description
    FROM invoice_items WHERE item_id IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT a.user_id, p.product_id, b.user_id IS NOT NULL AS is_bought
    FROM account_rows a CROSS JOIN product_rows p
    LEFT JOIN bought b ON b.user_id = a.user_id AND b.product_id = p.product_id
),
listings AS (
    SELECT row_number() OVER (ORDER BY sum(quantity) DESC NULLS LAST, item_id NULLS LAST,
                              product_name NULLS LAST, category NULLS LAST)::INT AS rank,
           item_id AS product_id, product_name, category AS product_category,
           sum(quantity)::BIGINT AS total_quantity_sold
    FROM invoice_items GROUP BY item_id, product_name, category
),
popularity AS (
    SELECT product_id, max(coalesce(total_quantity_sold, 0))::DOUBLE AS score,
           row_number() OVER (ORDER BY score DESC, product_id)::INT AS rank
    FROM listings WHERE product_id IS NOT NULL GROUP BY product_id
),
popular_lists AS (
    SELECT user_id, rank, product_id, score
    FROM account_rows CROSS JOIN popularity
    WHERE rank <= 5 AND user_id NOT IN (SELECT user_id FROM bought)
),
mf_scores AS (
    SELECT user_id, product_id, list_dot_product(u.factors, p.factors) AS score
    FROM mf_user_factors u CROSS JOIN mf_product_factors p
),
mf_ranked AS (
    SELECT user_id, product_id, score,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id)::INT AS rank
    FROM mf_scores ANTI JOIN bought USING (user_id, product_id)
),
intercept AS (SELECT weight AS intercept FROM logistic_weights WHERE feature = 'intercept'),
weights AS (
    SELECT feature, feature_value, weight FROM logistic_weights
    UNION ALL SELECT 'user_id', user_id, weight FROM logistic_user_weights
),
user_values AS (
    SELECT user_id,
           unnest(['user_id', 'user_occupation', 'user_loyalty_tier', 'user_account_type',
                   'user_sales_channel', 'user_ua_device']) AS feature,
           unnest([user_id, occupation, loyalty_tier_id, account_type, sales_channel, ua_device])
               AS feature_value
    FROM account_rows FULL JOIN habits USING (user_id) FULL JOIN logistic_user_weights USING (user_id)
),
product_values AS (
    SELECT product_id,
           unnest(['product_id', 'product_category', 'product_type', 'product_finish',
                   'product_print_size']) AS feature,
           unnest([product_id, category, item_type, finish, print_size]) AS feature_value
    FROM product_rows
    FULL JOIN (SELECT feature_value AS product_id FROM weights WHERE feature = 'product_id')
        USING (product_id)
),
user_terms AS (
    SELECT user_id, sum(coalesce(weight, 0)) AS user_term,
           list({'feature': feature, 'attribution': coalesce(weight, 0) - mean_weight}) AS parts
    FROM user_values LEFT JOIN weights USING (feature, feature_value) JOIN logistic_means USING (feature)
    GROUP BY user_id
),
product_terms AS (
    SELECT product_id, sum(coalesce(weight, 0)) AS product_term,
           list({'feature': feature, 'attribution': coalesce(weight, 0) - mean_weight}) AS parts
    FROM product_values LEFT JOIN weights USING (feature, feature_value) JOIN logistic_means USING (feature)
    GROUP BY product_id
),
margins AS (
    SELECT user_id, product_id, is_bought, (FROM intercept) + user_term + product_term AS margin
    FROM pairs JOIN user_terms USING (user_id) JOIN product_terms USING (product_id)
),
logistic_ranked AS (
    SELECT user_id, product_id, margin, 1 / (1 + exp(-margin)) AS predicted_likelihood,
           row_number() OVER (PARTITION BY user_id ORDER BY margin DESC, product_id)::INT AS rank
    FROM margins WHERE NOT is_bought
),
attributions AS (
    SELECT r.*, unnest(u.parts || p.parts, recursive := true)
    FROM logistic_ranked r JOIN user_terms u USING (user_id) JOIN product_terms p USING (product_id)
)
