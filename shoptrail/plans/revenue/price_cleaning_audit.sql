SELECT
    coalesce(currency, '') AS currency,
    count(*) AS line_count,
    count(*) - count(stripped) AS stripped_unreadable,
    count(*) - count(locale) AS locale_unreadable,
    count(*) FILTER (stripped <> locale) AS misread,
    coalesce(sum(amount * stripped), 0) AS stripped_revenue,
    coalesce(sum(amount * locale), 0) AS locale_revenue
FROM ({{checkout_items}})
WHERE time_stamp > 0 AND price IS NOT NULL
GROUP BY 1
