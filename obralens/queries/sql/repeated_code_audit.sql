-- uses: source_values
WITH cells AS (
    SELECT dataset, row_no, variable, value,
           max(value) FILTER (variable = 'codigo_unico') OVER (PARTITION BY dataset, row_no)
               AS codigo_unico
    FROM source_values
),
codes AS (
    SELECT dataset, codigo_unico, count(*) AS n_rows, min(row_no) AS first_row_no,
           count(DISTINCT version) AS n_versions
    FROM (SELECT dataset, codigo_unico, row_no, list(value ORDER BY variable) AS version
          FROM cells GROUP BY dataset, codigo_unico, row_no)
    GROUP BY dataset, codigo_unico
),
differences AS (
    SELECT dataset, codigo_unico,
           coalesce(string_agg(variable, ',' ORDER BY variable) FILTER (n_values > 1), '')
               AS differing_columns
    FROM (SELECT dataset, codigo_unico, variable, count(DISTINCT [value]) AS n_values
          FROM cells GROUP BY dataset, codigo_unico, variable)
    GROUP BY dataset, codigo_unico
)
SELECT * FROM codes JOIN differences USING (dataset, codigo_unico) WHERE n_rows > 1
