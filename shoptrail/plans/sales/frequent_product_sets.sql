WITH items AS ({{basket_items}}),
total AS (SELECT count(DISTINCT _id) AS baskets, greatest(3, (count(DISTINCT _id) + 499) // 500) AS needed FROM items),
ones AS (
    SELECT _id, [product_id] AS products FROM items
    QUALIFY count(*) OVER (PARTITION BY product_id) >= (SELECT needed FROM total)
),
twos AS (
    SELECT _id, a.products || b.products AS products FROM ones AS a JOIN ones AS b USING (_id)
    WHERE a.products[-1] < b.products[1]
    QUALIFY count(*) OVER (PARTITION BY a.products, b.products) >= (SELECT needed FROM total)
),
threes AS (
    SELECT _id, a.products || b.products AS products FROM twos AS a JOIN ones AS b USING (_id)
    WHERE a.products[-1] < b.products[1]
    QUALIFY count(*) OVER (PARTITION BY a.products, b.products) >= (SELECT needed FROM total)
),
fours AS (
    SELECT _id, a.products || b.products AS products FROM threes AS a JOIN ones AS b USING (_id)
    WHERE a.products[-1] < b.products[1]
    QUALIFY count(*) OVER (PARTITION BY a.products, b.products) >= (SELECT needed FROM total)
)
SELECT
    array_to_string(members, ',') AS products, len(members)::INTEGER AS set_size, count(*) AS baskets,
    count(*) / (SELECT baskets FROM total) AS support
FROM (FROM ones UNION ALL FROM twos UNION ALL FROM threes UNION ALL FROM fours) AS found (_id, members)
GROUP BY members
