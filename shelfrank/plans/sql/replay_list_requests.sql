WITH firsts AS (
    SELECT user_id, product_id, min(date_created) AS first_purchase
    FROM purchases WHERE date_created IS NOT NULL GROUP BY ALL
),
asked AS (
    SELECT DISTINCT request_id, account_id AS user_id, requested_at, requested_at::DATE AS day,
           requested_at + INTERVAL 168 HOUR AS deadline,
           account_id IN (SELECT user_id FROM mf_user_factors) AND EXISTS (
               FROM firsts f WHERE f.user_id = account_id AND first_purchase <= requested_at) AS is_known
    FROM list_requests WHERE account_id IS NOT NULL AND requested_at IS NOT NULL
),
charts AS (
    SELECT day, product_id, sum(quantity)::DOUBLE AS score
    FROM (SELECT DISTINCT day FROM asked) JOIN purchases ON date_created::DATE < day GROUP BY ALL
),
candidates AS (
    SELECT asked.*, product_id, score FROM asked JOIN mf_scores USING (user_id) WHERE is_known
    UNION ALL SELECT asked.*, product_id, score FROM asked JOIN charts USING (day) WHERE NOT is_known
),
entries AS (
    SELECT request_id, product_id, first_purchase <= deadline AS is_hit,
           row_number() OVER (PARTITION BY request_id ORDER BY score DESC, product_id)::INT AS rank
    FROM candidates LEFT JOIN firsts USING (user_id, product_id)
    WHERE first_purchase IS NULL OR first_purchase > requested_at QUALIFY rank <= 5
)
SELECT request_id, user_id, requested_at,
       if(is_known, 'Matrix Factorization', 'Popularity-Based') AS recommendation_source,
       coalesce(list(product_id ORDER BY rank) FILTER (rank > 0), []) AS listed_products,
       (SELECT count(*) FROM firsts f WHERE f.user_id = asked.user_id
            AND first_purchase > requested_at AND first_purchase <= deadline) AS new_products,
       count(*) FILTER (is_hit) AS hits, min(rank) FILTER (is_hit) AS first_hit_rank
FROM asked LEFT JOIN entries USING (request_id)
GROUP BY request_id, user_id, requested_at, deadline, is_known
