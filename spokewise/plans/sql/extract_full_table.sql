-- Each order's latest state up to the end of 2025-12-31.
SELECT * FROM salesorderheader
WHERE modifieddate < TIMESTAMP '2026-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY modifieddate DESC) = 1
