-- Order header rows modified on 2025-12-30, the day's latest per order.
SELECT * FROM salesorderheader
WHERE modifieddate >= TIMESTAMP '2025-12-30 00:00:00' AND modifieddate < TIMESTAMP '2025-12-31 00:00:00'
QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY modifieddate DESC) = 1
