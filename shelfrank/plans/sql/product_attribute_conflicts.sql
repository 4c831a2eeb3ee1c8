WITH cells AS (
    SELECT item_id AS product_id, entry_date,
           unnest(['product_name', 'category', 'item_type', 'finish', 'print_size']) AS attribute,
           unnest([product_name, category, item_type, finish, print_size]) AS attribute_value
    FROM invoice_items WHERE item_id IS NOT NULL
)
SELECT product_id, attribute,
       row_number() OVER (PARTITION BY product_id, attribute
                          ORDER BY count(*) DESC, attribute_value NULLS LAST)::INT AS rank,
       attribute_value, count(*) AS line_count,
       min(entry_date) AS first_entry_date, max(entry_date) AS last_entry_date
FROM cells
GROUP BY product_id, attribute, attribute_value
QUALIFY count(*) OVER (PARTITION BY product_id, attribute) > 1
