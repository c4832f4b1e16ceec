WITH lines AS ({{topic_revenue_lines}})
{{totals_of_lines}}
