WITH lines AS (SELECT row_number() OVER () AS line, * FROM ({{order_lines}})),
choices AS (
    SELECT DISTINCT line, currency, amount, revenue, entry.option_label, entry.value_label
    FROM (SELECT *, unnest(option) AS entry FROM lines)
)
SELECT currency, option_label, value_label, count(*) AS line_count, sum(amount)::BIGINT AS units,
    sum(revenue) AS revenue
FROM choices
WHERE option_label IS NOT NULL AND value_label IS NOT NULL
GROUP BY ALL
