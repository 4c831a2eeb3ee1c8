WITH entries AS (
    SELECT user_id, 'Matrix Factorization' AS recommendation_source, rank, product_id, score
    FROM mf_ranked
    UNION ALL
    SELECT user_id, 'Feature-Based (Logistic Regression)', rank, product_id, predicted_likelihood
    FROM logistic_ranked
    UNION ALL
    SELECT user_id, 'Popularity-Based', rank, product_id, score FROM popular_lists
)
SELECT user_id, recommendation_source,
       list(struct_pack(product_id, score) ORDER BY rank) AS top_recommendations
FROM entries WHERE rank <= 5 GROUP BY user_id, recommendation_source
