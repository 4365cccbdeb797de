-- uses: project_universe, f12b_typed, problem_category_hybrid
SELECT listing.*, form.row_no AS f12b_row_no, ult_problema, ult_estado_situacional,
       coalesce(form.avance_fisico, own.numbers['avance_fisico'],
                CASE WHEN tiene_avan_fisico = 'NO' THEN 0 END) AS avance_fisico,
       avance_ejecucion, ult_fec_decla_estim, primer_devengado, ultimo_devengado,
       devengado_acumulado, fec_primer_devengado, fec_ultimo_devengado, categoria_problema
FROM project_universe AS listing
LEFT JOIN (SELECT 'ACTIVE' AS lifecycle, * FROM typed_rows WHERE dataset = 'detalle') AS own
       ON own.lifecycle = listing.lifecycle AND own.row_no = listing.row_no
LEFT JOIN f12b_typed AS form ON form.codigo_unico = listing.codigo_unico
LEFT JOIN problem_category_hybrid AS problem ON problem.row_no = form.row_no
