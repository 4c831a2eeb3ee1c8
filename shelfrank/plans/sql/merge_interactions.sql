WITH loaded AS (
    SELECT *, CASE WHEN greatest(line_loaded, invoice_loaded) >= '2025-12-01 00:00:00+00' THEN 3
                   WHEN greatest(line_loaded, invoice_loaded) >= '2025-07-01 00:00:00+00' THEN 2
                   ELSE 1 END AS load_number
    FROM purchases
)
SELECT user_id, product_id, sum(quantity)::BIGINT AS interaction_score,
       min(load_number) AS first_load, max(load_number) AS last_load
FROM loaded GROUP BY ALL
