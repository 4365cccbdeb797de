-- uses: projects
SELECT codigo_unico, lifecycle, row_no, f12b_row_no, semaforo_brecha, semaforo_reporte, rango_costo,
       pct_ejecucion_presupuestal
FROM projects
