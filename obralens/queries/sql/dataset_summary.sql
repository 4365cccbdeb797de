-- uses: source_values
WITH widths (dataset, n_columns) AS (
    SELECT 'detalle', count(*) - 1 FROM (DESCRIBE detalle)
    UNION ALL SELECT 'f12b', count(*) - 1 FROM (DESCRIBE f12b)
    UNION ALL SELECT 'cierre', count(*) - 1 FROM (DESCRIBE cierre)
),
codes AS (
    SELECT dataset, row_no, value, count(value) OVER (PARTITION BY dataset, value) AS copies
    FROM source_values WHERE variable = 'codigo_unico'
)
SELECT dataset, count(row_no) AS n_rows, n_columns::INT AS n_columns,
       count(DISTINCT value) AS n_codes, count(row_no) - count(value) AS n_keyless,
       count(*) FILTER (copies > 1) AS n_repeated_rows
FROM widths LEFT JOIN codes USING (dataset)
GROUP BY dataset, n_columns
