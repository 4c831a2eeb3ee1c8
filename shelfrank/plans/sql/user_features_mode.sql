WITH counted AS (
    SELECT account_id, sales_channel, ua_device,
           count(sales_channel) OVER (PARTITION BY account_id, sales_channel) AS channels,
           count(ua_device) OVER (PARTITION BY account_id, ua_device) AS devices
    FROM invoices
)
SELECT account_id,
       first(sales_channel ORDER BY channels DESC, sales_channel) AS user_sales_channel,
       first(ua_device ORDER BY devices DESC, ua_device) AS user_ua_device,
       max(channels) AS channel_rows, max(devices) AS device_rows
FROM counted GROUP BY account_id
