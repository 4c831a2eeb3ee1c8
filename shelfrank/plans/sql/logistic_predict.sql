SELECT user_id, product_id, predicted_likelihood FROM logistic_ranked
