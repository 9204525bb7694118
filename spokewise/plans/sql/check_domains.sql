-- Rows whose code is outside its list, upper-cased and without trailing blanks; NULL passes.
WITH person_c AS (SELECT * FROM person),
employee_c AS (SELECT * FROM employee),
product_c AS (
  SELECT * FROM product QUALIFY row_number() OVER (PARTITION BY productid ORDER BY modifieddate DESC) = 1
)
SELECT 'person' AS table_name, 'persontype' AS column_name,
       count(*) FILTER (WHERE upper(rtrim(persontype)) NOT IN ('SC','VC','IN','EM','SP','GC')) AS violations FROM person_c
UNION ALL SELECT 'employee', 'gender', count(*) FILTER (WHERE upper(rtrim(gender)) NOT IN ('M','F')) FROM employee_c
UNION ALL SELECT 'employee', 'maritalstatus', count(*) FILTER (WHERE upper(rtrim(maritalstatus)) NOT IN ('M','S')) FROM employee_c
UNION ALL SELECT 'product', 'class', count(*) FILTER (WHERE upper(rtrim(class)) NOT IN ('L','M','H')) FROM product_c
UNION ALL SELECT 'product', 'productline', count(*) FILTER (WHERE upper(rtrim(productline)) NOT IN ('S','T','M','R')) FROM product_c
UNION ALL SELECT 'product', 'style', count(*) FILTER (WHERE upper(rtrim(style)) NOT IN ('W','M','U')) FROM product_c
