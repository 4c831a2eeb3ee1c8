SELECT user_id, product_id, occupation AS user_occupation, loyalty_tier_id AS user_loyalty_tier,
       account_type AS user_account_type, sales_channel AS user_sales_channel,
       ua_device AS user_ua_device, category AS product_category, item_type AS product_type,
       finish AS product_finish, print_size AS product_print_size
FROM pairs
JOIN account_rows USING (user_id) LEFT JOIN habits USING (user_id) JOIN product_rows USING (product_id)
WHERE NOT is_bought
