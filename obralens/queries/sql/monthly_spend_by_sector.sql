-- uses: projects
SELECT sector,
       list_position(['ene', 'feb', 'mar', 'abr', 'may', 'jun', 'jul', 'ago', 'set', 'oct', 'nov',
                      'dic'], variable[5:7]) AS mes,
       count(*) FILTER (as_number > 0) AS n_paying, coalesce(sum(as_number), 0) AS spent,
       sum(spent) OVER (PARTITION BY sector ORDER BY mes) AS spent_to_date
FROM projects JOIN source_values ON source_values.row_no = f12b_row_no
WHERE dataset = 'f12b' AND regexp_full_match(variable, 'dev_..._anio_vig')
GROUP BY sector, mes
