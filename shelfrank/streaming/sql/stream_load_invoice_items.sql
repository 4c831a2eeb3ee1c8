SELECT DISTINCT * FROM invoice_items
