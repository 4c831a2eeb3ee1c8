WITH per_user AS (SELECT count(*) AS n FROM pairs WHERE is_bought GROUP BY user_id),
per_product AS (SELECT count(*) AS n FROM pairs WHERE is_bought GROUP BY product_id)
SELECT (SELECT count(*) FROM account_rows) AS user_count,
       (SELECT count(*) FROM product_rows) AS product_count,
       count(*) FILTER (is_bought) AS bought_pairs,
       count(*) FILTER (NOT is_bought) AS unseen_pairs,
       avg(is_bought::INT) AS density,
       (SELECT count(*) FROM account_rows) - (SELECT count(*) FROM per_user) AS cold_users,
       (SELECT count(*) FROM product_rows) - (SELECT count(*) FROM per_product) AS cold_products,
       (SELECT coalesce(max(n), 0) FROM per_user) AS max_products_per_user,
       (SELECT coalesce(max(n), 0) FROM per_product) AS max_users_per_product
FROM pairs
