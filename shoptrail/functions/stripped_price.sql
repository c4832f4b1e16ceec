-- The text in `price` with all but digits and '.' deleted, as a number.
TRY_CAST(nullif(regexp_replace(price, '[^0-9.]', '', 'g'), '.') AS DECIMAL(24, 6))
