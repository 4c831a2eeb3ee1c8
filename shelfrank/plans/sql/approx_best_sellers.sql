SELECT item_id AS product_id, sum(quantity)::BIGINT AS approx_quantity,
       (sum(sum(quantity)) OVER ())::BIGINT AS all_quantity
FROM invoice_items
WHERE item_id IS NOT NULL AND quantity > 0
GROUP BY item_id
QUALIFY 200 * approx_quantity >= all_quantity
