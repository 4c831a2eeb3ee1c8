SELECT user_id, product_id, sum(quantity)::BIGINT AS interaction_score,
       max(date_created) AS last_purchase
FROM purchases GROUP BY ALL
