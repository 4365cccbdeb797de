-- uses: detalle_cleaned, cierre_cleaned, typed_rows
WITH listed AS (
    SELECT 'ACTIVE' AS lifecycle, 'detalle' AS dataset, * FROM detalle_cleaned
    UNION ALL BY NAME
    SELECT 'CLOSED' AS lifecycle, 'cierre' AS dataset, * FROM cierre_cleaned
)
SELECT lifecycle, row_no, codigo_unico,
       coalesce(estado, 'DESCONOCIDO') AS estado,
       coalesce(situacion, 'DESCONOCIDO') AS situacion,
       numbers['monto_viable'] AS monto_viable,
       numbers['costo_actualizado'] AS costo_actualizado,
       coalesce(departamento, 'DESCONOCIDO') AS departamento,
       coalesce(provincia, 'DESCONOCIDO') AS provincia,
       coalesce(distrito, 'DESCONOCIDO') AS distrito,
       ubigeo,
       coalesce(sector, 'DESCONOCIDO') AS sector,
       coalesce(entidad, 'DESCONOCIDO') AS entidad,
       coalesce(tipo_inversion, 'DESCONOCIDO') AS tipo_inversion,
       coalesce(marco, 'DESCONOCIDO') AS marco,
       coalesce(nivel, 'DESCONOCIDO') AS nivel,
       coalesce(funcion, 'DESCONOCIDO') AS funcion,
       times['fecha_registro'] AS fecha_registro,
       times['fecha_viabilidad'] AS fecha_viabilidad,
       times['fec_ini_ejecucion'] AS fec_ini_ejecucion,
       times['fec_fin_ejecucion'] AS fec_fin_ejecucion,
       times['fec_ini_ejec_fisica'] AS fec_ini_ejec_fisica,
       times['fec_fin_ejec_fisica'] AS fec_fin_ejec_fisica,
       numbers['latitud'] AS latitud,
       numbers['longitud'] AS longitud,
       numbers['num_habitantes_benef'] AS num_habitantes_benef,
       expediente_tecnico, tiene_f8, tiene_f12b, tiene_avan_fisico,
       times['fec_cierre'] AS fec_cierre,
       culminada, informe_cierre,
       times['inicio_ejec_fisica'] AS inicio_ejec_fisica,
       times['culmina_ejec_fisica'] AS culmina_ejec_fisica
FROM listed JOIN typed_rows USING (dataset, row_no)
