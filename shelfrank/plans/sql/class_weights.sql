SELECT is_bought::BIGINT AS target_interaction, count(*) AS pair_count,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
FROM pairs GROUP BY is_bought
