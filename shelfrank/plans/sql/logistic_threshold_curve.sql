WITH cases AS (
    SELECT percent, is_bought, 1 / (1 + exp(-margin)) > percent / 100 AS is_predicted
    FROM range(5, 100, 5) thresholds(percent) LEFT JOIN margins ON true
)
SELECT percent::INT AS threshold_percent,
       count(*) FILTER (is_predicted AND is_bought) AS true_positives,
       count(*) FILTER (is_predicted AND NOT is_bought) AS false_positives,
       count(*) FILTER (NOT is_predicted AND is_bought) AS false_negatives,
       count(*) FILTER (NOT is_predicted AND NOT is_bought) AS true_negatives,
       avg(is_bought::INT) FILTER (is_predicted) AS precision,
       avg(is_predicted::INT) FILTER (is_bought) AS recall
FROM cases GROUP BY percent
