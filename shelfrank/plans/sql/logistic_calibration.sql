WITH cases AS (SELECT is_bought, 1 / (1 + exp(-margin)) AS likelihood FROM margins)
SELECT least(floor(likelihood * 10) + 1, 10)::INT AS band, count(*) AS pair_count,
       count(*) FILTER (is_bought) AS bought_pairs, avg(likelihood) AS mean_likelihood,
       avg(is_bought::INT) AS purchase_rate
FROM cases GROUP BY band
