-- uses: profiled_values
WITH variables (dataset, variable) AS (
    SELECT 'detalle', column_name FROM (DESCRIBE detalle)
    UNION ALL SELECT 'f12b', column_name FROM (DESCRIBE f12b)
    UNION ALL SELECT 'cierre', column_name FROM (DESCRIBE cierre)
),
texts AS (
    SELECT dataset, variable, count(*) AS n, count(value) AS n_texts FROM source_values GROUP BY ALL
),
numbers AS (SELECT dataset, variable, count(x) AS n_numbers FROM profiled_values GROUP BY ALL)
SELECT dataset, variable, coalesce(n - coalesce(n_numbers, n_texts), 0) AS n_missing,
       100 * n_missing / n AS pct_missing,
       (row_number() OVER (PARTITION BY dataset ORDER BY n_missing DESC, variable))::INT AS place
FROM variables LEFT JOIN texts USING (dataset, variable) LEFT JOIN numbers USING (dataset, variable)
WHERE variable <> 'row_no'
