WITH sales AS (
    SELECT currency, product_id, sum(revenue) AS revenue FROM ({{order_lines}}) WHERE product_id <> '' GROUP BY ALL
),
running AS (
    SELECT
        *,
        sum(revenue) OVER (PARTITION BY currency ORDER BY revenue DESC, product_id) AS so_far,
        sum(revenue) OVER (PARTITION BY currency) AS total
    FROM sales
    WHERE revenue > 0
)
SELECT
    currency, product_id, revenue,
    so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN (so_far - revenue) * 100 < total * 80 THEN 'A' WHEN (so_far - revenue) * 100 < total * 95 THEN 'B'
        ELSE 'C' END AS revenue_class
FROM running
