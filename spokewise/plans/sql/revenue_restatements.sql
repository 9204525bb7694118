-- Orders and revenue per order month as known at each month's end, where they differ from the month before.
WITH months AS (
  SELECT DISTINCT date_trunc('month', modifieddate)::DATE AS known_month
  FROM (SELECT modifieddate FROM salesorderheader UNION ALL SELECT modifieddate FROM salesorderdetail)
), orders AS (
  SELECT known_month, salesorderid, max_by(date_trunc('month', orderdate)::DATE, modifieddate) AS order_month
  FROM months JOIN salesorderheader ON modifieddate < known_month + INTERVAL 1 MONTH GROUP BY 1, 2
), lines AS (
  SELECT known_month, salesorderid, salesorderdetailid,
         max_by(unitprice * orderqty::DECIMAL(5, 0) * (1 - unitpricediscount)::DECIMAL(10, 4), modifieddate) AS revenue
  FROM months JOIN salesorderdetail ON modifieddate < known_month + INTERVAL 1 MONTH GROUP BY 1, 2, 3
), found AS (
  SELECT order_month, known_month, count(DISTINCT salesorderid) AS orders, sum(revenue) AS revenue
  FROM lines JOIN orders USING (known_month, salesorderid) GROUP BY 1, 2
), known AS (
  SELECT order_month, known_month, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue
  FROM (SELECT DISTINCT order_month FROM found) CROSS JOIN months LEFT JOIN found USING (order_month, known_month)
), compared AS (
  SELECT *, lag(orders, 1, 0) OVER w AS orders_before, revenue - lag(revenue, 1, 0) OVER w AS change
  FROM known WINDOW w AS (PARTITION BY order_month ORDER BY known_month)
)
SELECT order_month, known_month, orders, revenue, change FROM compared WHERE orders <> orders_before OR change <> 0
