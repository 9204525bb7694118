-- Every total and subtotal of current lines by period, territory, channel and product subcategory.
WITH orders AS (
  SELECT * FROM salesorderheader QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY modifieddate DESC) = 1
), details AS (
  SELECT * FROM salesorderdetail
  QUALIFY row_number() OVER (PARTITION BY salesorderid, salesorderdetailid ORDER BY modifieddate DESC) = 1
), products AS (
  SELECT * FROM product QUALIFY row_number() OVER (PARTITION BY productid ORDER BY modifieddate DESC) = 1
), lines AS (
  SELECT o.salesorderid, customerid, territoryid, onlineorderflag, productsubcategoryid, orderqty,
         date_trunc('year', orderdate)::DATE AS y, date_trunc('month', orderdate)::DATE AS m,
         unitprice * orderqty::DECIMAL(5, 0) * (1 - unitpricediscount)::DECIMAL(10, 4) AS revenue
  FROM details d JOIN orders o USING (salesorderid) LEFT JOIN products p USING (productid)
)
SELECT CASE WHEN grouping(m) = 0 THEN 'month' WHEN grouping(y) = 0 THEN 'year' ELSE 'all' END AS period,
       CASE WHEN grouping(m) = 0 THEN m WHEN grouping(y) = 0 THEN y END AS period_start,
       grouping(territoryid) = 0 AS by_territory, territoryid, grouping(onlineorderflag) = 0 AS by_channel, onlineorderflag,
       grouping(productsubcategoryid) = 0 AS by_subcategory, productsubcategoryid,
       count(*) AS lines, count(DISTINCT salesorderid) AS orders, count(DISTINCT customerid) AS customers,
       sum(orderqty)::BIGINT AS units, sum(revenue) AS revenue
FROM lines
GROUP BY GROUPING SETS ((), (y), (m)), CUBE (territoryid, onlineorderflag, productsubcategoryid)
HAVING count(*) > 0
