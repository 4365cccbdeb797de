-- uses: f12b_cleaned, keyword_rules
SELECT row_no, arg_min(category, rule_no) AS categoria_problema
FROM f12b_cleaned LEFT JOIN keyword_rules ON regexp_matches(lower(ult_problema), keywords)
GROUP BY row_no
