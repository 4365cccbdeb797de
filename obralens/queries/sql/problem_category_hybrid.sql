-- uses: problem_keyword_category, problem_nearest_anchor
SELECT row_no, codigo_unico,
       coalesce(keyword.categoria_problema, anchor.categoria_problema, 'OTRO')
           AS categoria_problema,
       CASE WHEN keyword.categoria_problema IS NOT NULL THEN 'KEYWORD'
            WHEN anchor.categoria_problema IS NOT NULL THEN 'ANCHOR'
            ELSE 'DEFAULT' END AS decided_by
FROM f12b_cleaned
JOIN problem_keyword_category AS keyword USING (row_no)
LEFT JOIN problem_nearest_anchor AS anchor USING (ult_problema)
