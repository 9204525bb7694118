-- State as of 2025-12-30 with the 2025-12-31 slice upserted: batch rows replace stored ones.
WITH target AS (
  SELECT * FROM salesorderheader WHERE modifieddate < TIMESTAMP '2025-12-31 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY modifieddate DESC) = 1
), batch AS (
  SELECT * FROM salesorderheader
  WHERE modifieddate >= TIMESTAMP '2025-12-31 00:00:00' AND modifieddate < TIMESTAMP '2026-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY modifieddate DESC) = 1
)
SELECT * FROM batch
UNION ALL
SELECT * FROM target WHERE salesorderid NOT IN (SELECT salesorderid FROM batch)
