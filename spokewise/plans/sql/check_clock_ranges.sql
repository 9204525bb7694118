-- Employee birth dates from 1930-01-01 to 18 years before the run, hire dates from 1996-07-01 to a day after.
SELECT 'employee' AS table_name, 'birthdate' AS column_name,
       count(*) FILTER (WHERE NOT (birthdate BETWEEN DATE '1930-01-01' AND DATE '2008-01-02')) AS violations
FROM employee
UNION ALL
SELECT 'employee', 'hiredate',
       count(*) FILTER (WHERE NOT (hiredate BETWEEN DATE '1996-07-01' AND DATE '2026-01-03'))
FROM employee
