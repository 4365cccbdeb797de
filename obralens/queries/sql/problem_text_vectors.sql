-- uses: text_words, mean_word_vectors
SELECT text AS ult_problema, len(words)::INT AS n_words, coalesce(n_known, 0)::INT AS n_known,
       embedding
FROM text_words LEFT JOIN mean_word_vectors USING (text)
WHERE text IN (SELECT ult_problema FROM f12b_cleaned)
