WITH dated AS (
    SELECT user_id, product_id, quantity,
           date_trunc('month', date_created AT TIME ZONE 'UTC')::DATE AS month_start
    FROM purchases WHERE date_created IS NOT NULL
),
listed AS (
    SELECT m.month_start, d.product_id
    FROM (SELECT DISTINCT month_start FROM dated) m JOIN dated d ON d.month_start < m.month_start
    GROUP BY m.month_start, d.product_id
    QUALIFY row_number() OVER (PARTITION BY m.month_start ORDER BY sum(quantity) DESC, product_id) <= 5
),
first_purchases AS (
    SELECT DISTINCT user_id, product_id, month_start FROM dated
    QUALIFY month_start = min(month_start) OVER (PARTITION BY user_id)
)
SELECT f.month_start, count(DISTINCT user_id) AS new_users, count(l.product_id) AS hits,
       count(DISTINCT user_id) FILTER (l.product_id IS NOT NULL) AS users_hit,
       users_hit / new_users AS hit_rate
FROM first_purchases f
LEFT JOIN listed l ON l.month_start = f.month_start AND l.product_id = f.product_id
GROUP BY f.month_start
