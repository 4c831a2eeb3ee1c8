WITH weekly AS (
    SELECT date_trunc('week', entry_date)::DATE AS week_start, item_id AS product_id,
           sum(quantity)::BIGINT AS total_quantity_sold, count(*) AS line_count
    FROM invoice_items
    WHERE item_id IS NOT NULL AND quantity IS NOT NULL AND entry_date IS NOT NULL
    GROUP BY ALL
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY total_quantity_sold DESC, product_id)::INT
           AS rank,
       product_id, total_quantity_sold, line_count
FROM weekly QUALIFY rank <= 5
