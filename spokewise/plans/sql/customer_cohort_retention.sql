WITH orders AS (
    SELECT customerid, date_trunc('month', orderdate)::DATE AS month FROM salesorderheader
    QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY modifieddate DESC) = 1
),
cohorts AS (SELECT customerid, min(month) AS cohort_month FROM orders GROUP BY customerid),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month),
active AS (
    SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_later, count(DISTINCT customerid) AS active_customers
    FROM orders JOIN cohorts USING (customerid) GROUP BY ALL
)
SELECT cohort_month, months_later, cohort_customers, active_customers, active_customers / cohort_customers AS retention
FROM active JOIN sizes USING (cohort_month)
