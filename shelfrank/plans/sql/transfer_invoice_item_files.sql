SELECT * FROM invoice_items
