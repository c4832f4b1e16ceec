-- The currency labels, and the revenue column of each.
SELECT * FROM (VALUES
    ('MXN $', 'total_mxn_usd'), ('Ft', 'total_ft'), ('zł', 'total_pln'), ('CLP', 'total_clp'),
    ('SGD $', 'total_sgd_usd'), ('AU $', 'total_au_usd'), ('HKD $', 'total_hkd_usd'), ('NZD $', 'total_nzd_usd'),
    ('$', 'total_usd'), ('£', 'total_gbp'), ('CAD $', 'total_cad_usd'), ('￥', 'total_jpy'), ('€', 'total_eur')
) AS labels (currency, column_name)
