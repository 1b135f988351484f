WITH members AS (
    SELECT *, min(week_start) OVER (PARTITION BY customer_id) AS cohort_week
    FROM {{valued_purchases}}
    WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM members GROUP BY cohort_week
)
SELECT cohort_week, CAST((week_start - cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       CAST(sum(points) AS BIGINT) AS points
FROM members
JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
