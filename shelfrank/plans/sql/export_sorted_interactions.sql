SELECT row_number() OVER (ORDER BY user_id, interaction_score DESC, product_id) AS row_position, *
FROM bought
