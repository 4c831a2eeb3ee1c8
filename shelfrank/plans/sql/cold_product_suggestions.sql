SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY margin DESC, product_id)::INT AS rank,
       product_id, predicted_likelihood
FROM (SELECT * EXCLUDE rank FROM logistic_ranked) ANTI JOIN mf_product_factors USING (product_id)
QUALIFY rank <= 5
