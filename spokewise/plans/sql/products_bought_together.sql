WITH orders AS (SELECT DISTINCT salesorderid FROM salesorderheader),
lines AS (
    SELECT salesorderid, productid FROM salesorderdetail
    QUALIFY row_number() OVER (PARTITION BY salesorderid, salesorderdetailid ORDER BY modifieddate DESC) = 1
),
baskets AS (SELECT DISTINCT salesorderid, productid FROM lines SEMI JOIN orders USING (salesorderid)),
single AS (SELECT productid, count(*) AS n FROM baskets GROUP BY productid),
pairs AS (
    SELECT a.productid AS product_a, b.productid AS product_b, count(*) AS orders
    FROM baskets a JOIN baskets b ON a.salesorderid = b.salesorderid AND a.productid < b.productid
    GROUP BY ALL
)
SELECT product_a, product_b, orders, a.n AS orders_a, b.n AS orders_b,
       orders::DOUBLE * (SELECT count(DISTINCT salesorderid) FROM baskets) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN single a ON a.productid = product_a JOIN single b ON b.productid = product_b
