-- uses: detalle_cleaned
SELECT tiene_avan_fisico,
       nullif(count(*) FILTER (tiene_f12b = 'SI'), 0) AS n_si,
       nullif(count(*) FILTER (tiene_f12b = 'NO'), 0) AS n_no,
       nullif(count(*) FILTER (tiene_f12b NOT IN ('SI', 'NO')), 0) AS n_other,
       nullif(count(*) FILTER (tiene_f12b IS NULL), 0) AS n_missing
FROM detalle_cleaned
GROUP BY tiene_avan_fisico
