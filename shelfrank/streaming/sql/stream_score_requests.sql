SELECT DISTINCT request_id, account_id AS user_id, item_id AS product_id, requested_at,
       1 / (1 + exp(-((FROM intercept) + coalesce(user_term, 0) + coalesce(product_term, 0))))
           AS predicted_likelihood
FROM list_requests
LEFT JOIN user_terms u ON u.user_id = account_id
LEFT JOIN product_terms p ON p.product_id = item_id
WHERE item_id IS NOT NULL
