SELECT invoice_id, load_id,
       'OH-' || printf('%05d', load_id) AS order_reference,
       'INV-' || strftime(date_created AT TIME ZONE 'UTC', '%Y') || printf('-%05d', load_id)
           AS invoice_label,
       date_created + INTERVAL 5 MINUTE AS approval_due,
       date_approved > approval_due AS approved_late,
       lower(strftime(date_created AT TIME ZONE 'UTC', '%a')) AS created_weekday,
       CASE WHEN credit_card_transaction_id IS NOT NULL THEN 'card'
            WHEN paypal_transaction_id IS NOT NULL THEN 'wallet' END AS payment_method
FROM invoices
