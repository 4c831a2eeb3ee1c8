SELECT user_id, loyalty_tier_id, occupation,
       list(struct_pack(product_id, predicted_interaction_score_confidence := score,
                        product_name, category, item_type, description) ORDER BY rank)
           AS enriched_recommendations
FROM mf_ranked LEFT JOIN account_rows USING (user_id) LEFT JOIN product_rows USING (product_id)
WHERE rank <= 5
GROUP BY user_id, loyalty_tier_id, occupation
