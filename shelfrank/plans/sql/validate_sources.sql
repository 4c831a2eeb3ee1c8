WITH checked AS (
    UNPIVOT (
        SELECT 'accounts' AS table_name,
               account_id IS NULL AS null_account_id,
               count(account_id) OVER (PARTITION BY account_id) > 1 AS repeated_account_id
        FROM accounts
    ) ON COLUMNS(* EXCLUDE table_name)
    UNION ALL
    UNPIVOT (
        SELECT 'invoices' AS table_name,
               invoice_id IS NULL AS null_invoice_id,
               count(invoice_id) OVER (PARTITION BY invoice_id) > 1 AS repeated_invoice_id,
               account_id IS NULL AS null_account_id,
               account_id IS NOT NULL
                   AND NOT EXISTS (FROM accounts a WHERE a.account_id = i.account_id)
                   AS unknown_account_id,
               invoice_id IS NOT NULL
                   AND NOT EXISTS (FROM invoice_items l WHERE l.invoice_id = i.invoice_id) AS no_lines
        FROM invoices i
    ) ON COLUMNS(* EXCLUDE table_name)
    UNION ALL
    UNPIVOT (
        SELECT 'invoice_items' AS table_name,
               item_id IS NULL AS null_item_id,
               invoice_id IS NULL AS null_invoice_id,
               invoice_id IS NOT NULL
                   AND NOT EXISTS (FROM invoices i WHERE i.invoice_id = l.invoice_id)
                   AS unknown_invoice_id,
               quantity IS NULL AS null_quantity,
               coalesce(quantity <= 0, false) AS nonpositive_quantity
        FROM invoice_items l
    ) ON COLUMNS(* EXCLUDE table_name)
)
SELECT table_name, name AS check_name, count(*) FILTER (value) AS failed_rows, count(*) AS total_rows
FROM checked GROUP BY ALL
