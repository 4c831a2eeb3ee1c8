SELECT row_number() OVER (ORDER BY margin DESC, user_id, product_id)::INT AS rank,
       user_id, product_id, predicted_likelihood
FROM (SELECT * EXCLUDE rank FROM logistic_ranked)
QUALIFY rank <= 10
