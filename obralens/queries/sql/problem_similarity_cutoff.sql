-- uses: problem_category_hybrid
WITH forms AS (
    SELECT hybrid.categoria_problema AS before, decided_by, similarity,
           CASE WHEN similarity < 0.5 THEN 'OTRO' ELSE before END AS after
    FROM problem_category_hybrid AS hybrid
    JOIN f12b_cleaned USING (row_no)
    LEFT JOIN problem_nearest_anchor USING (ult_problema)
)
SELECT category AS categoria_problema,
       count(*) FILTER (before = category AND decided_by = 'KEYWORD') AS n_keyword,
       count(*) FILTER (before = category) AS n_without_cutoff,
       count(*) FILTER (after = category) AS n_with_cutoff,
       avg(similarity) FILTER (before = category) AS mean_similarity
FROM (SELECT category FROM keyword_rules UNION ALL SELECT 'OTRO')
LEFT JOIN forms ON category IN (before, after)
GROUP BY category
