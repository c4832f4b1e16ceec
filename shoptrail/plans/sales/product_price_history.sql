WITH seconds AS (
    SELECT product_id, currency, time_stamp, max(price) AS price
    FROM ({{observed_prices}})
    WHERE time_stamp > 0 AND time_stamp < 10000000000
    GROUP BY ALL
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY product_id, currency ORDER BY time_stamp)
            - row_number() OVER (PARTITION BY product_id, currency, price ORDER BY time_stamp) AS run
    FROM seconds
)
SELECT
    product_id, currency,
    min(time_stamp) AS valid_from,
    lead(min(time_stamp)) OVER (PARTITION BY product_id, currency ORDER BY min(time_stamp)) AS valid_to,
    price,
    count(*) AS observed_seconds
FROM runs
GROUP BY product_id, currency, price, run
