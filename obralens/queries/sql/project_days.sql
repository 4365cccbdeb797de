-- Each project under each date role, with its time if the calendar has that day.
-- uses: projects
SELECT date_role, CASE WHEN year(moment) BETWEEN 2000 AND 2035 THEN moment END AS moment,
       costo_actualizado, brecha
FROM projects UNPIVOT INCLUDE NULLS (moment FOR date_role IN (
    fecha_registro, fecha_viabilidad, fec_ini_ejecucion, fec_fin_ejecucion, ult_fec_decla_estim))
