SELECT
    grain, currency,
    if(grain LIKE 'store%', coalesce(store_id, ''), '*') AS store_id,
    if(grain LIKE '%month', strftime(event_date, '%Y-%m'), '*') AS order_month,
    count(DISTINCT _id) AS order_count,
    count(DISTINCT nullif(device_id, '')) AS buyers,
    sum(revenue) AS revenue
FROM (SELECT *, unnest(['store_month', 'store', 'month', 'currency']) AS grain FROM ({{order_lines}}))
WHERE event_date IS NOT NULL
GROUP BY 1, 2, 3, 4
