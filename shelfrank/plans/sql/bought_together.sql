WITH contents AS (
    SELECT DISTINCT invoice_id, item_id FROM invoice_items
    WHERE quantity > 0 AND invoice_id IS NOT NULL AND item_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS baskets FROM contents),
together AS (
    SELECT a.item_id AS product_id, b.item_id AS partner_id, a.baskets, b.baskets AS partner_baskets,
           count(*) AS basket_count, (SELECT count(DISTINCT invoice_id) FROM contents) AS total
    FROM counted a JOIN counted b USING (invoice_id) WHERE a.item_id <> b.item_id GROUP BY 1, 2, 3, 4
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY basket_count DESC, partner_id)::INT AS rank,
       partner_id, basket_count, basket_count / baskets AS confidence,
       basket_count * total / (baskets * partner_baskets) AS lift
FROM together WHERE basket_count * total > baskets * partner_baskets QUALIFY rank <= 5
