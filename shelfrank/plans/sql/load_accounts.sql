WITH tidy AS (
    SELECT record_id, nullif(trim(COLUMNS(* EXCLUDE record_id), ' '), '') FROM account_feed
),
valid AS (
    SELECT * FROM tidy
    WHERE list_bool_and([
            t IS NULL OR (regexp_full_match(t, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d( UTC)?')
                          AND t >= '0001' AND try_strptime(t[:19], '%Y-%m-%d %H:%M:%S') IS NOT NULL)
            FOR t IN [created_date, membership_start_date, membership_downgrade_date]])
      AND coalesce(lower(trial_pro_level_used) IN ('true', 'false'), true)
      AND coalesce(regexp_full_match(subscription_type, '-?\d{1,18}'), true)
)
SELECT account_id,
       try_cast(created_date[:19] || '+00' AS TIMESTAMPTZ) AS created_date,
       membership_id,
       occupation,
       try_cast(membership_start_date[:19] || '+00' AS TIMESTAMPTZ) AS membership_start_date,
       try_cast(membership_downgrade_date[:19] || '+00' AS TIMESTAMPTZ) AS membership_downgrade_date,
       (try_cast(valid.created_date[:10] AS DATE) + INTERVAL 2 YEAR) AT TIME ZONE 'UTC' AS expired_date,
       lower(trial_pro_level_used) = 'true' AS trial_pro_level_used,
       account_type,
       record_id AS load_id,
       TIMESTAMP '2026-03-01' AS inserted_date_time,
       try_cast(subscription_type AS BIGINT) AS subscription_type,
       TIMESTAMPTZ '2026-03-01 00:00:00+00' AS effective_load_time,
       1::BIGINT AS active_flag,
       DATE '2026-03-01' AS active_date,
       loyalty_tier_id
FROM valid
