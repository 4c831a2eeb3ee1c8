SELECT invoice_id, line_number, item_id AS product_id, quantity, account_id AS user_id, date_created,
       greatest(l.effective_load_time, i.effective_load_time) AS matched_at
FROM invoice_items l JOIN invoices i USING (invoice_id)
WHERE quantity > 0
  AND abs(epoch_us(l.effective_load_time) - epoch_us(i.effective_load_time)) <= 720 * 3600000000
