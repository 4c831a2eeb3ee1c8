SELECT DISTINCT request_id, user_id, rank, product_id, score
FROM list_requests JOIN mf_ranked ON user_id = account_id
WHERE rank <= 5
