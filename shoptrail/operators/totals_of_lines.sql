-- The revenue table for the relation `lines`.
SELECT
    product_id,
    TRY_CAST(round(coalesce(sum(revenue) FILTER (currency = 'MXN $'), 0), 2) AS DECIMAL(18, 2)) AS total_mxn_usd,
    TRY_CAST(round(coalesce(sum(revenue) FILTER (currency = 'Ft'), 0), 2) AS DECIMAL(18, 2)) AS total_ft,
    TRY_CAST(round(coalesce(sum(revenue) FILTER (currency = 'zł'), 0), 2) AS DECIMAL(18, 2)) AS total_pln,
    TRY_CAST(round(coalesce(sum(revenue) FILTER (currency = 'CLP'), 0), 2) AS DECIMAL(18, 2)) AS total_clp,
    TRY_CAST(round(coalesce(sum(revenue) FILTER (currency = 'SGD $'), 0), 2) AS DECIMAL(18, 2)) AS total_sgd_usd,
    TRY_CAST(round(coalesce(sum(revenue) FILTER (currency = 'AU $'), 0), 2) AS DECIMAL(18, 2)) AS total_au_usd,
    TRY_CAST(round(coalesce(sum(revenue) FILTER (currency = 'HKD $'), 0), 2) AS DECIMAL(18, 2)) AS total_hkd_usd,
    TRY_CAST(round(coalesce(sum(revenue) FILTER (currency = 'NZD $'), 0), 2) AS DECIMAL(18, 2)) AS total_nzd_usd,
    TRY_CAST(round(coalesce(sum(revenue) FILTER (currency = '$'), 0), 2) AS DECIMAL(18, 2)) AS total_usd,
    TRY_CAST(round(coalesce(sum(revenue) FILTER (currency = '£'), 0), 2) AS DECIMAL(18, 2)) AS total_gbp,
    TRY_CAST(round(coalesce(sum(revenue) FILTER (currency = 'CAD $'), 0), 2) AS DECIMAL(18, 2)) AS total_cad_usd,
    TRY_CAST(round(coalesce(sum(revenue) FILTER (currency = '￥'), 0), 2) AS DECIMAL(18, 2)) AS total_jpy,
    TRY_CAST(round(coalesce(sum(revenue) FILTER (currency = '€'), 0), 2) AS DECIMAL(18, 2)) AS total_eur
FROM lines
GROUP BY product_id
