-- Per customer: first and last order, orders, active months and spend over current orders.
WITH orders AS (
  SELECT * FROM salesorderheader
  QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY modifieddate DESC) = 1
)
SELECT customerid, min(orderdate) AS first_order, max(orderdate) AS last_order, count(*) AS orders,
       count(DISTINCT date_trunc('month', orderdate)) AS active_months, sum(totaldue) AS total_spent
FROM orders GROUP BY customerid
