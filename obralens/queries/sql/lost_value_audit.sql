-- uses: source_values
WITH checked (datasets, kind, variables) AS (VALUES
    (['detalle', 'cierre'], 'NUMBER', ['monto_viable', 'costo_actualizado', 'latitud', 'longitud']),
    (['detalle', 'cierre'], 'TIME', ['fecha_registro', 'fecha_viabilidad']),
    (['detalle'], 'NUMBER', ['num_habitantes_benef', 'avance_fisico']),
    (['detalle'], 'TIME', ['fec_ini_ejecucion', 'fec_fin_ejecucion', 'fec_ini_ejec_fisica',
                           'fec_fin_ejec_fisica']),
    (['cierre'], 'TIME', ['fec_cierre', 'inicio_ejec_fisica', 'culmina_ejec_fisica']),
    (['f12b'], 'NUMBER', ['avance_fisico', 'avance_ejecucion', 'devengado_acumulado']),
    (['f12b'], 'TIME', ['ult_fec_decla_estim']),
    (['f12b'], 'MONTH', ['primer_devengado', 'ultimo_devengado'])
)
SELECT dataset, row_no, variable, value AS lost_value,
       CASE WHEN kind = 'NUMBER' AND as_number IS NULL THEN 'NOT_NUMBER'
            WHEN kind = 'MONTH' AND as_month IS NULL THEN 'NOT_MONTH'
            WHEN kind = 'TIME' AND as_time IS NULL THEN 'NOT_TIME'
            WHEN kind = 'TIME' AND year(as_time) > 2036 THEN 'FAR_FUTURE' END AS reason
FROM source_values JOIN checked ON dataset IN datasets AND variable IN variables
WHERE value IS NOT NULL AND reason IS NOT NULL
