-- Per event day: items (first arrival of each id), late arrivals and the longest delay.
WITH first AS (
  SELECT * FROM shoppingcartitem
  QUALIFY row_number() OVER (PARTITION BY shoppingcartitemid ORDER BY modifieddate) = 1
)
SELECT CAST(datecreated AS DATE) AS day, count(*) AS items,
       count(*) FILTER (WHERE modifieddate > datecreated + INTERVAL 1 HOUR) AS late_items,
       max(floor(date_diff('microsecond', datecreated, modifieddate) / 1000000))::BIGINT AS max_delay_seconds
FROM first GROUP BY 1
