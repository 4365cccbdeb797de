-- The words of every distinct problem text and anchor sentence.
-- uses: f12b_cleaned
SELECT text, regexp_extract_all(lower(text), '\pL+') AS words
FROM (SELECT ult_problema AS text FROM f12b_cleaned UNION SELECT anchor_text FROM problem_anchors)
WHERE text IS NOT NULL
