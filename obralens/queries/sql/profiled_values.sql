-- The values of the numeric columns that are profiled; junk is null.
-- uses: source_values
SELECT dataset, variable, as_number AS x
FROM source_values
WHERE (dataset = 'detalle' AND variable IN (
          'dev_anio_actual', 'avance_fisico', 'pim_anio_actual', 'deven_acumul_anio_ant',
          'costo_actualizado', 'monto_viable', 'avance_ejecucion', 'num_habitantes_benef'))
   OR (dataset = 'f12b' AND variable IN (
          'avance_fisico', 'devengado_acumulado', 'avance_ejecucion'))
