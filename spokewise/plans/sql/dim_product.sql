-- Type-2 product history: the last state of each day a product changed, a new version where the
-- standard cost differs from the previous examined day, valid from the next midnight.
WITH daily AS (
  SELECT *, CAST(modifieddate AS DATE) AS day FROM product
  QUALIFY row_number() OVER (PARTITION BY productid, CAST(modifieddate AS DATE) ORDER BY modifieddate DESC) = 1
), marked AS (
  SELECT *, lag(standardcost) OVER (PARTITION BY productid ORDER BY day) AS prev_cost,
         lag(day) OVER (PARTITION BY productid ORDER BY day) AS prev_day
  FROM daily
), versions AS (
  SELECT *, CAST(day + INTERVAL 1 DAY AS TIMESTAMP) AS valid_from FROM marked
  WHERE prev_day IS NULL OR standardcost IS DISTINCT FROM prev_cost
)
SELECT md5(CAST(productid AS VARCHAR)) AS product_id, productid AS nk_product, name, productnumber AS product_number,
       makeflag AS make_flag, finishedgoodsflag AS finished_goods_flag, color,
       safetystocklevel AS safety_stock_level, reorderpoint AS reorder_point, standardcost AS standard_cost,
       listprice AS list_price, size, sizeunitmeasurecode AS size_unit_measure_code,
       weightunitmeasurecode AS weight_unit_measure_code, weight, daystomanufacture AS days_to_manufacture,
       productline AS product_line, class, style, productsubcategoryid AS product_subcategory_id,
       productmodelid AS product_model_id, sellstartdate AS sell_start_date, sellenddate AS sell_end_date,
       discontinueddate AS discontinued_date, modifieddate AS modified_date, valid_from,
       lead(valid_from) OVER (PARTITION BY productid ORDER BY valid_from) AS valid_to
FROM versions
