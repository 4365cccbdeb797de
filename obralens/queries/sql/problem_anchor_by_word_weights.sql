-- uses: text_words, residual_texts
WITH corpus AS (SELECT DISTINCT ult_problema AS text FROM f12b_cleaned WHERE text IS NOT NULL),
occurrences AS (
    SELECT text, word, count(*) AS n
    FROM (SELECT text, unnest(words) AS word FROM text_words)
    GROUP BY text, word
),
spread AS (SELECT word, count(*) AS d FROM occurrences JOIN corpus USING (text) GROUP BY word),
weights AS (
    SELECT text, word, n * ln(((SELECT count(*) FROM corpus) + 1) / (coalesce(d, 0) + 1)) AS weight
    FROM occurrences LEFT JOIN spread USING (word)
),
units AS (
    SELECT text, word, weight / sqrt(sum(weight * weight) OVER (PARTITION BY text)) AS weight
    FROM weights
    WHERE weight > 0
),
best AS (
    SELECT own.text AS ult_problema, categoria, sum(own.weight * other.weight) AS cosine
    FROM units AS own
    JOIN units AS other USING (word)
    JOIN problem_anchors ON anchor_text = other.text
    GROUP BY own.text, categoria, anchor_no
    QUALIFY row_number() OVER (PARTITION BY own.text ORDER BY round(cosine, 12) DESC, anchor_no) = 1
)
SELECT ult_problema, coalesce(categoria, 'OTRO') AS categoria_problema,
       coalesce(cosine, 0) AS similarity
FROM residual_texts LEFT JOIN best USING (ult_problema)
