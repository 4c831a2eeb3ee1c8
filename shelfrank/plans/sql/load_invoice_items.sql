SELECT item_id,
       CASE WHEN invoice_id IN (SELECT invoice_id FROM invoices) THEN invoice_id END AS invoice_id,
       line_number, product_name, category, quantity, total_amount,
       TIMESTAMPTZ '2026-03-01 00:00:00+00' AS effective_load_time,
       TIMESTAMP '2026-03-01' AS inserted_date_time,
       DATE '2026-03-01' AS entry_date
FROM invoice_items
