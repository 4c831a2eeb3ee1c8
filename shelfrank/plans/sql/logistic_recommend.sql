SELECT user_id, list(struct_pack(product_id, predicted_likelihood) ORDER BY rank) AS top_recommendations
FROM logistic_ranked WHERE rank <= 5 GROUP BY user_id
