WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM ({{basket_items}}))
SELECT
    a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets, a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) / a.baskets AS confidence,
    count(*) * (SELECT count(DISTINCT _id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items AS a JOIN items AS b ON a._id = b._id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 2
