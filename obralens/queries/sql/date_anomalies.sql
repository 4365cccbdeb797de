-- uses: source_values
WITH times AS (SELECT row_no, variable, as_time FROM source_values WHERE dataset = 'detalle')
SELECT 'FUTURE' AS issue, variable, count(as_time) AS n_checked,
       count(*) FILTER (year(as_time) > 2031) AS n
FROM unnest(['fecha_registro', 'fecha_viabilidad', 'fec_ini_ejecucion', 'fec_fin_ejecucion'])
     AS checked (variable)
LEFT JOIN times USING (variable)
GROUP BY variable
UNION ALL
SELECT 'INVERTED', 'fechas', count(begins.as_time >= ends.as_time),
       count(*) FILTER (begins.as_time >= ends.as_time)
FROM times AS begins JOIN times AS ends USING (row_no)
WHERE begins.variable = 'fec_ini_ejecucion' AND ends.variable = 'fec_fin_ejecucion'
