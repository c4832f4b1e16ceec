WITH observations AS (FROM ({{observed_prices}}) WHERE price > 0),
medians AS (
    SELECT product_id, currency, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM observations
    GROUP BY product_id, currency
    HAVING count(*) >= 5
)
SELECT _id, line_no, product_id, currency, price, median_price
FROM observations JOIN medians USING (product_id, currency)
WHERE collection = 'checkout_success' AND (price > 10 * median_price OR 10 * price < median_price)
