-- The distinct problem texts that no keyword catches, with their numbers of forms.
-- uses: f12b_cleaned, problem_keyword_category
SELECT ult_problema, count(*) AS n
FROM f12b_cleaned JOIN problem_keyword_category USING (row_no)
WHERE ult_problema IS NOT NULL AND categoria_problema IS NULL
GROUP BY ult_problema
