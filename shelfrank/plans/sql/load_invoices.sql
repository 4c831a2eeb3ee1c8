WITH profiles AS (SELECT DISTINCT account_id, membership_id, occupation FROM accounts)
SELECT i.invoice_id, i.account_id, i.date_created, i.total_amount, p.membership_id, p.occupation,
       i.sales_channel, i.ua_device, i.load_id,
       TIMESTAMPTZ '2026-03-01 00:00:00+00' AS effective_load_time,
       TIMESTAMP '2026-03-01' AS inserted_date_time
FROM invoices i LEFT JOIN profiles p ON p.account_id = i.account_id
WHERE (SELECT count(*) FROM profiles other WHERE other.account_id = i.account_id) <= 1
