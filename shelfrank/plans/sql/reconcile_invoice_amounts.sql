WITH sums AS (
    SELECT invoice_id, count(*) AS lines, sum(total_amount) AS total FROM invoice_items GROUP BY ALL
),
rated AS (
    SELECT *, CASE WHEN tax_rate BETWEEN 0 AND 1 THEN tax_rate::VARCHAR::DECIMAL(5, 4) END AS rate
    FROM invoices
)
SELECT invoice_id, load_id, coalesce(lines, 0) AS line_count,
       round(coalesce(total, 0), 2)::DECIMAL(38, 2) AS lines_total,
       round(lines_total * rate, 2)::DECIMAL(38, 2) AS expected_tax,
       (round(total_amount, 2) - lines_total - expected_tax)::DECIMAL(38, 2) AS difference
FROM rated LEFT JOIN sums USING (invoice_id)
