SELECT account_id, sales_channel AS user_sales_channel, ua_device AS user_ua_device,
       invoice_id, date_created
FROM invoices
QUALIFY row_number() OVER (
    PARTITION BY account_id
    ORDER BY date_created DESC NULLS LAST, invoice_id DESC NULLS LAST,
             effective_load_time DESC NULLS LAST, sales_channel DESC NULLS LAST,
             ua_device DESC NULLS LAST) = 1
