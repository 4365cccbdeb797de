-- uses: projects, source_values
WITH figures AS (
    SELECT dataset, row_no, variable,
           CASE WHEN as_number > 100 THEN 100 ELSE as_number END AS figure
    FROM source_values WHERE variable IN ('avance_fisico', 'avance_ejecucion')
)
SELECT listed.variable,
       CASE WHEN listed.figure IS NULL AND form.figure IS NULL THEN 'NEITHER'
            WHEN listed.figure IS NULL THEN 'FORM_ONLY'
            WHEN form.figure IS NULL THEN 'LIST_ONLY'
            WHEN form.figure - listed.figure > 1 THEN 'FORM_HIGHER'
            WHEN listed.figure - form.figure > 1 THEN 'LIST_HIGHER'
            ELSE 'AGREE' END AS agreement,
       count(*) AS n_projects,
       100 * n_projects / sum(n_projects) OVER (PARTITION BY listed.variable) AS pct,
       avg(form.figure - listed.figure) AS mean_difference
FROM projects
JOIN (FROM figures WHERE dataset = 'detalle') AS listed USING (row_no)
LEFT JOIN (FROM figures WHERE dataset = 'f12b') AS form
       ON form.row_no = f12b_row_no AND form.variable = listed.variable
WHERE lifecycle = 'ACTIVE'
GROUP BY listed.variable, agreement
