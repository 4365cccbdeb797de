-- For each cleaned code, null included, its rows in each source.
-- uses: source_values
SELECT value AS codigo_unico,
       count(*) FILTER (dataset = 'detalle') AS n_detalle,
       count(*) FILTER (dataset = 'cierre') AS n_cierre,
       count(*) FILTER (dataset = 'f12b') AS n_f12b
FROM source_values
WHERE variable = 'codigo_unico'
GROUP BY value
