SELECT feature, count(*) AS pair_count, avg(abs(attribution)) AS mean_abs_attribution,
       min(attribution) AS min_attribution, max(attribution) AS max_attribution
FROM attributions GROUP BY feature
