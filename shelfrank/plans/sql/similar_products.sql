WITH nonzero AS (FROM mf_product_factors WHERE list_dot_product(factors, factors) > 0),
cosines AS (
    SELECT a.product_id, b.product_id AS similar_product_id,
           round(list_cosine_similarity(a.factors, b.factors), 9) AS similarity
    FROM nonzero a JOIN nonzero b ON a.product_id != b.product_id
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, similar_product_id)::INT
           AS rank,
       similar_product_id, similarity
FROM cosines QUALIFY rank <= 5
