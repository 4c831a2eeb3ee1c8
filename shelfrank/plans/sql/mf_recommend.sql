SELECT user_id,
       list(struct_pack(product_id, predicted_interaction_score_confidence := score) ORDER BY rank)
           AS top_recommendations
FROM mf_ranked WHERE rank <= 5 GROUP BY user_id
