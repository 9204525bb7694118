-- Orders and revenue per order territory and calendar month of current orders.
WITH orders AS (
  SELECT * FROM salesorderheader
  QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY modifieddate DESC) = 1
)
SELECT o.territoryid, t.name AS territory_name, year(o.orderdate) AS year, month(o.orderdate) AS month,
       count(*) AS orders, sum(o.totaldue) AS revenue
FROM orders o LEFT JOIN salesterritory t ON o.territoryid = t.territoryid
GROUP BY 1, 2, 3, 4
