-- uses: f12b_cleaned, typed_rows
SELECT row_no, codigo_unico, ult_problema, ult_estado_situacional,
       numbers['avance_fisico'] AS avance_fisico,
       numbers['avance_ejecucion'] AS avance_ejecucion,
       times['ult_fec_decla_estim'] AS ult_fec_decla_estim,
       primer_devengado, ultimo_devengado,
       numbers['devengado_acumulado'] AS devengado_acumulado,
       months['primer_devengado'] AS fec_primer_devengado,
       months['ultimo_devengado'] AS fec_ultimo_devengado
FROM f12b_cleaned JOIN typed_rows USING (row_no)
WHERE dataset = 'f12b'
