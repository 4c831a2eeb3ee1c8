SELECT item_id AS product_id, product_name, category, item_type, finish, print_size, description,
       (sum(count(*)) OVER (PARTITION BY item_id))::BIGINT AS line_count,
       count(*) OVER (PARTITION BY item_id) AS variant_count
FROM invoice_items
WHERE item_id IS NOT NULL
GROUP BY item_id, product_name, category, item_type, finish, print_size, description
QUALIFY row_number() OVER (
    PARTITION BY item_id
    ORDER BY count(*) DESC, product_name NULLS LAST, category NULLS LAST, item_type NULLS LAST,
             finish NULLS LAST, print_size NULLS LAST, description NULLS LAST) = 1
