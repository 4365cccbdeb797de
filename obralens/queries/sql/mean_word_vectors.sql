-- The mean vector of the known words, for each text that has any.
-- uses: text_words
WITH elements AS (
    SELECT text, unnest(embedding)::DOUBLE AS element, generate_subscripts(embedding, 1) AS axis
    FROM (SELECT text, unnest(words) AS word FROM text_words) JOIN word_vectors USING (word)
)
SELECT text, any_value(n) AS n_known, list(mean ORDER BY axis) AS embedding
FROM (SELECT text, axis, count(*) AS n, avg(element) AS mean FROM elements GROUP BY text, axis)
GROUP BY text
