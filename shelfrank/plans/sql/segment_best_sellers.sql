WITH segments AS (
    SELECT user_id, unnest(['occupation', 'loyalty_tier_id', 'account_type']) AS attribute,
           unnest([occupation, loyalty_tier_id, account_type]) AS attribute_value
    FROM account_rows
)
SELECT attribute, attribute_value,
       row_number() OVER (PARTITION BY attribute, attribute_value
                          ORDER BY sum(interaction_score) DESC, product_id)::INT AS rank,
       product_id, sum(interaction_score)::BIGINT AS total_quantity, count(*) AS buyer_count
FROM segments JOIN bought USING (user_id)
WHERE attribute_value IS NOT NULL
GROUP BY attribute, attribute_value, product_id
QUALIFY rank <= 5
