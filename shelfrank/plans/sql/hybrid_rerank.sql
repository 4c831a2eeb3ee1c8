WITH shortlists AS (
    SELECT user_id, product_id, score,
           (FROM intercept) + coalesce(user_term, 0) + coalesce(product_term, 0) AS margin
    FROM mf_ranked LEFT JOIN user_terms USING (user_id) LEFT JOIN product_terms USING (product_id)
    WHERE rank <= 50
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY margin DESC, product_id)::INT AS rank,
       product_id, score AS mf_score, 1 / (1 + exp(-margin)) AS predicted_likelihood
FROM shortlists QUALIFY rank <= 5
