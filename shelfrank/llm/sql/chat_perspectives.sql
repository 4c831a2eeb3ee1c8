-- Holds for conversations whose turn numbers are not repeated hundreds of times.
WITH turns AS (
    SELECT DISTINCT conv_id, turn, role, coalesce(text, '') AS text,
           turn - (turn % 512 + 512) % 512 AS first_turn
    FROM conversations WHERE conv_id IS NOT NULL
),
participants AS (SELECT DISTINCT conv_id, role AS perspective FROM turns WHERE role <> 'system'),
messages AS (
    SELECT *, role IS NOT DISTINCT FROM perspective AS is_own,
           replace(regexp_replace(coalesce(role, 'unknown'), '[\x09-\x0D ]', '_', 'g'), '<|', '< |') AS name,
           '<|im_start|>' || CASE WHEN is_own THEN 'assistant' WHEN role = 'system' THEN 'system'
                                  ELSE 'user name=' || name END || chr(10) AS header,
           header || replace(text, '<|', '< |') || '<|im_end|>' || chr(10) AS message
    FROM turns JOIN participants USING (conv_id)
),
placed AS (
    SELECT *, sum(length(message)) OVER (PARTITION BY conv_id, perspective, first_turn
                                         ORDER BY turn NULLS FIRST, role NULLS FIRST, text) AS reached
    FROM messages
)
SELECT conv_id, perspective, first_turn, 0::BIGINT AS piece,
       string_agg(message, '' ORDER BY reached) AS text,
       coalesce(list({'start': (reached - length(message) + length(header))::INT, 'end': (reached - 1)::INT}
                     ORDER BY reached) FILTER (is_own), []) AS loss_spans,
       list(is_own ORDER BY reached) AS turn_mask
FROM placed GROUP BY conv_id, perspective, first_turn
