SELECT user_id, rank, product_id, margin,
       first(feature ORDER BY attribution DESC, feature) AS best_feature,
       max(attribution) AS best_attribution,
       first(feature ORDER BY attribution, feature) AS worst_feature,
       min(attribution) AS worst_attribution
FROM attributions WHERE rank <= 5 GROUP BY user_id, rank, product_id, margin
