SELECT user_id, product_id, score AS predicted_interaction_score_confidence FROM mf_scores
