SELECT account_id AS user_id, item_id AS product_id, sum(quantity)::BIGINT AS interaction_score
FROM invoice_items JOIN invoices USING (invoice_id)
WHERE quantity > 0
GROUP BY ALL
