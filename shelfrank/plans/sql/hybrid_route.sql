WITH candidates AS (
    SELECT user_id, product_id, 1 AS turn, rank AS place, 'Matrix Factorization' AS recommendation_source
    FROM mf_ranked
    UNION ALL
    SELECT user_id, product_id, 2, rank, 'Feature-Based (Logistic Regression)'
    FROM logistic_ranked ANTI JOIN mf_ranked USING (user_id, product_id)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY turn, place)::INT AS rank,
       product_id, recommendation_source
FROM candidates SEMI JOIN account_rows USING (user_id) SEMI JOIN bought USING (user_id)
QUALIFY rank <= 5
UNION ALL
SELECT user_id, rank, product_id, 'Popularity-Based' FROM popular_lists
