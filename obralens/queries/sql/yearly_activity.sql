-- uses: source_values
SELECT variable,
       CASE WHEN variable IN ('fecha_registro', 'fec_ini_ejecucion') AND length(value) = 19
            THEN year(as_time)
            WHEN variable = 'primer_devengado' AND regexp_full_match(value, '(?s)\d{4}..')
            THEN value[1:4]::INT END::INT AS anio,
       count(*) AS n
FROM source_values
WHERE dataset = 'detalle' AND anio IS NOT NULL
GROUP BY ALL
