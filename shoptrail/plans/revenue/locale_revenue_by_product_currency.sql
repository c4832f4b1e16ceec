WITH lines AS (
    SELECT
        coalesce(product_id, TRY_CAST(regexp_extract(quoted_id, '^[0-9]{1,9}$') AS INTEGER), 0)::BIGINT AS product_id,
        currency,
        amount * locale AS revenue
    FROM ({{checkout_items}})
    WHERE time_stamp > 0 AND locale IS NOT NULL
)
{{totals_of_lines}}
