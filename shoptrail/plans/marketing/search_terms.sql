WITH typed AS (
    SELECT
        device_id,
        list_filter(
            string_split(regexp_extract(split_part(current_url, '#', 1), '(?s)\?(.*)', 1), '&'),
            lambda parameter: starts_with(parameter, 'q=')
        )[1][3:] AS escaped
    FROM shop_events
    WHERE collection = 'search'
),
terms AS (
    SELECT
        device_id,
        regexp_replace(trim(lower(TRY(url_decode(replace(escaped, '+', ' ')))), ' '), ' +', ' ', 'g') AS term
    FROM typed
    WHERE regexp_full_match(escaped, '([^%]|%[0-9A-Fa-f]{2})*')
)
SELECT term, count(*) AS searches, count(DISTINCT nullif(device_id, '')) AS devices
FROM terms
WHERE term <> '' AND NOT contains(term, chr(65533))
GROUP BY term
