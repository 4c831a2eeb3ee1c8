SELECT user_id, rank, product_id, score FROM mf_ranked WHERE rank <= 5
