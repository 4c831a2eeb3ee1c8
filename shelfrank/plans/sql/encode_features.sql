WITH holders AS (
    SELECT feature, feature_value FROM user_values SEMI JOIN account_rows USING (user_id)
    UNION ALL
    SELECT feature, feature_value FROM product_values SEMI JOIN product_rows USING (product_id)
)
SELECT row_number() OVER (
           ORDER BY list_position(
               ['user_id', 'product_id', 'user_occupation', 'user_loyalty_tier', 'user_account_type',
                'user_sales_channel', 'user_ua_device', 'product_category', 'product_type',
                'product_finish', 'product_print_size'], feature), feature_value NULLS LAST) - 1 AS slot,
       feature, feature_value,
       row_number() OVER (PARTITION BY feature ORDER BY feature_value NULLS LAST) - 1 AS value_index,
       count(*) AS holder_count
FROM holders GROUP BY feature, feature_value
