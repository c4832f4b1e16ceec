-- The text in `price` as a shopper reads it: sign, whole part and decimals.
list_transform([regexp_replace(price, '[^0-9.,-]', '', 'g')], lambda kept:
    CASE WHEN regexp_matches(kept, '[0-9]') THEN TRY_CAST(
        regexp_extract(kept, '^-?')
        || '0' || regexp_replace(regexp_replace(kept, '[.,][0-9]{1,2}$', ''), '[^0-9]', '', 'g')
        || '.' || regexp_extract(kept, '[.,]([0-9]{1,2})$', 1) || '0'
    AS DECIMAL(24, 6)) END
)[1]
