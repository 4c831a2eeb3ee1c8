SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY score DESC, user_id)::INT AS rank,
       user_id, score
FROM mf_scores ANTI JOIN bought USING (user_id, product_id)
QUALIFY rank <= 100
