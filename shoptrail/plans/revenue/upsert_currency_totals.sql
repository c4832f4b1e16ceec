WITH computed AS ({{revenue_by_product_currency}})
SELECT product_id, if(product_id IN (SELECT product_id FROM stored_totals), 'updated', 'inserted') AS action,
    * EXCLUDE (product_id)
FROM computed
UNION ALL
SELECT product_id, 'kept', * EXCLUDE (product_id) FROM stored_totals ANTI JOIN computed USING (product_id)
