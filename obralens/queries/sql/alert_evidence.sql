-- uses: projects
SELECT lifecycle,
       CASE WHEN form.avance_fisico IS NOT NULL THEN 'FORM'
            WHEN lifecycle = 'ACTIVE' AND own.numbers['avance_fisico'] IS NOT NULL THEN 'LIST'
            WHEN projects.avance_fisico = 0 THEN 'ASSUMED_NONE'
            ELSE 'ASSUMED_COMPLETE' END AS evidence,
       count(*) AS n_with_gap, count(*) FILTER (brecha > 10) AS n_alerts,
       count(*) FILTER (brecha > 30) AS n_critico, avg(brecha) AS mean_gap
FROM projects
JOIN f12b_typed AS form ON form.row_no = f12b_row_no
LEFT JOIN (FROM typed_rows WHERE dataset = 'detalle') AS own ON own.row_no = projects.row_no
WHERE brecha IS NOT NULL
GROUP BY lifecycle, evidence
