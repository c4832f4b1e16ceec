WITH weeks AS (SELECT DISTINCT device_id, date_trunc('week', event_date)::DATE AS week FROM ({{tracked_events}})),
cohorts AS (
    SELECT device_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size FROM weeks
    GROUP BY device_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(*) AS active_devices, cohort_size,
    count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (device_id)
GROUP BY cohort_week, week, cohort_size
