{{revenue_by_product_currency}}
