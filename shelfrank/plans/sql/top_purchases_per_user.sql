SELECT user_id,
       list(struct_pack(product_id, interaction_score) ORDER BY interaction_score DESC, product_id)[:5]
           AS top_purchases,
       count(*) AS product_count
FROM bought GROUP BY user_id
