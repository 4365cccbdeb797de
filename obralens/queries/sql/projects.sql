-- The first gold row of each code, with its bands.
-- uses: gold_master
SELECT *,
       CASE WHEN brecha IS NULL THEN 'SIN DATO'
            WHEN brecha <= 10 THEN 'NORMAL'
            WHEN brecha <= 30 THEN 'ALERTA'
            ELSE 'CRITICO' END AS semaforo_brecha,
       CASE WHEN dias_sin_reporte IS NULL THEN 'SIN DATO'
            WHEN dias_sin_reporte <= 30 THEN 'AL DIA'
            WHEN dias_sin_reporte <= 90 THEN 'REZAGADO'
            ELSE 'PARALIZADO' END AS semaforo_reporte,
       CASE WHEN costo_actualizado IS NULL THEN 'SIN DATO'
            WHEN costo_actualizado < 500000 THEN 'PEQUENO'
            WHEN costo_actualizado < 5000000 THEN 'MEDIANO'
            WHEN costo_actualizado < 50000000 THEN 'GRANDE'
            ELSE 'MEGAPROYECTO' END AS rango_costo,
       round(devengado_acumulado / nullif(costo_actualizado, 0) * 100, 2)
           AS pct_ejecucion_presupuestal
FROM gold_master
QUALIFY row_number() OVER (PARTITION BY codigo_unico ORDER BY lifecycle, row_no, f12b_row_no) = 1
