WITH stored AS (
    SELECT account_id, occupation, loyalty_tier_id, account_type
    FROM accounts WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id
        ORDER BY effective_load_time DESC NULLS LAST, load_id DESC NULLS LAST,
                 occupation DESC NULLS LAST, loyalty_tier_id DESC NULLS LAST,
                 account_type DESC NULLS LAST) = 1
),
changes AS (
    FROM (SELECT record_id, nullif(trim(COLUMNS(* EXCLUDE record_id), ' '), '') FROM account_feed)
    WHERE account_id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY account_id)
)
SELECT account_id, occupation, loyalty_tier_id, account_type,
       if(account_id IN (SELECT account_id FROM stored), 'updated', 'inserted') AS merge_action,
       record_id
FROM changes
UNION ALL
SELECT *, 'kept', NULL FROM stored ANTI JOIN changes USING (account_id)
