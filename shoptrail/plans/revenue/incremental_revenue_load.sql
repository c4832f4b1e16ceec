WITH lines AS (FROM ({{topic_revenue_lines}}) UNION ALL FROM ({{totals_table_scan}}))
{{totals_of_lines}}
