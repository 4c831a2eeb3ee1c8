WITH cases AS (
    SELECT is_bought, margin > 0 AS is_predicted,
           least(greatest(1 / (1 + exp(-margin)), 1e-15), 1 - 1e-15) AS p,
           rank() OVER (ORDER BY margin) + (count(*) OVER (PARTITION BY margin) - 1) / 2 AS mid_rank
    FROM margins
)
SELECT count(*) AS pair_count,
       count(*) FILTER (is_bought) AS positive_count,
       avg(is_bought::INT) FILTER (is_predicted) AS precision,
       avg(is_predicted::INT) FILTER (is_bought) AS recall,
       avg((is_bought = is_predicted)::INT) AS accuracy,
       2 * count(*) FILTER (is_bought AND is_predicted)
           / nullif(positive_count + count(*) FILTER (is_predicted), 0) AS f1_score,
       avg(-ln(if(is_bought, p, 1 - p))) AS log_loss,
       (avg(mid_rank) FILTER (is_bought) - (positive_count + 1) / 2)
           / nullif(pair_count - positive_count, 0) AS roc_auc
FROM cases
