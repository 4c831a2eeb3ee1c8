WITH firsts AS (
    SELECT user_id, product_id, min(date_created) AS first_purchase
    FROM purchases WHERE date_created IS NOT NULL GROUP BY ALL
),
of_accounts AS (
    SELECT DISTINCT ON (user_id, product_id) user_id, product_id, occupation AS user_occupation,
           loyalty_tier_id AS user_loyalty_tier, account_type AS user_account_type
    FROM firsts LEFT JOIN accounts ON account_id = user_id AND effective_load_time < first_purchase
    ORDER BY effective_load_time DESC, occupation DESC, loyalty_tier_id DESC, account_type DESC
),
of_invoices AS (
    SELECT DISTINCT ON (user_id, product_id) user_id, product_id,
           sales_channel AS user_sales_channel, ua_device AS user_ua_device
    FROM firsts LEFT JOIN invoices ON account_id = user_id AND effective_load_time < first_purchase
    ORDER BY effective_load_time DESC, sales_channel DESC, ua_device DESC
),
of_lines AS (
    SELECT DISTINCT ON (user_id, product_id) user_id, product_id, category AS product_category,
           item_type AS product_type, finish AS product_finish, print_size AS product_print_size
    FROM firsts LEFT JOIN invoice_items ON item_id = product_id AND effective_load_time < first_purchase
    ORDER BY effective_load_time DESC, category DESC, item_type DESC, finish DESC, print_size DESC
)
FROM firsts JOIN of_accounts USING (user_id, product_id) JOIN of_invoices USING (user_id, product_id)
JOIN of_lines USING (user_id, product_id)
