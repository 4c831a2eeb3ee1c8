SELECT p.product_id, count(rank) AS times_listed, count(*) FILTER (rank = 1) AS times_first,
       avg(rank) AS mean_rank,
       (SELECT count(*) FROM bought b WHERE b.product_id = p.product_id) AS buyer_count
FROM mf_product_factors p LEFT JOIN (FROM mf_ranked WHERE rank <= 5) USING (product_id)
GROUP BY p.product_id
