-- Salespeople ranked by sales within each month of current orders.
WITH orders AS (
  SELECT * FROM salesorderheader
  QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY modifieddate DESC) = 1
), monthly AS (
  SELECT year(orderdate) AS year, month(orderdate) AS month, salespersonid, count(*) AS orders,
         sum(totaldue) AS sales
  FROM orders WHERE salespersonid IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, rank() OVER (PARTITION BY year, month ORDER BY sales DESC NULLS FIRST) AS month_rank FROM monthly
