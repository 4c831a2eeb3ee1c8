SELECT invoice_id, line_number, item_id, quantity, unnest(generate_series(1, quantity)) AS unit_number
FROM invoice_items WHERE quantity > 0
