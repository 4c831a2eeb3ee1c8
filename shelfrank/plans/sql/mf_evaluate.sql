WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS place
    FROM mf_scores
),
counted AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY place) AS hits_so_far,
           count(*) OVER (PARTITION BY user_id) AS relevant
    FROM placed JOIN bought USING (user_id, product_id)
)
SELECT count(DISTINCT user_id) AS user_count, count(*) AS pair_count,
       sum(if(place <= 5, hits_so_far / place / least(5, relevant), 0)) / user_count
           AS mean_average_precision,
       sum(interaction_score * (place - 1)) / sum(interaction_score)
           / (SELECT nullif(count(*) - 1, 0) FROM mf_product_factors) AS average_rank
FROM counted
