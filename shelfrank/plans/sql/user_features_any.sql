SELECT account_id, min(sales_channel) AS user_sales_channel, min(ua_device) AS user_ua_device,
       count(*) AS invoice_rows
FROM invoices GROUP BY account_id
