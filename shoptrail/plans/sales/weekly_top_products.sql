WITH sales AS (
    SELECT currency, date_trunc('week', event_date)::DATE AS week_start, product_id, sum(amount)::BIGINT AS units,
        sum(revenue) AS revenue
    FROM ({{order_lines}})
    WHERE event_date IS NOT NULL AND product_id <> ''
    GROUP BY ALL
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY currency, week_start ORDER BY revenue DESC, product_id))::INT AS place
    FROM sales
)
SELECT this.currency, this.week_start, this.place, this.product_id, this.units, this.revenue,
    earlier.place AS previous_place
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.currency = this.currency AND earlier.product_id = this.product_id
        AND earlier.week_start = this.week_start - 7
WHERE this.place <= 10
