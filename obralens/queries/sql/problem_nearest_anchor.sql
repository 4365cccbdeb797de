-- uses: residual_texts, mean_word_vectors
WITH directed AS (SELECT * FROM mean_word_vectors WHERE list_dot_product(embedding, embedding) > 0),
anchors AS (SELECT * FROM problem_anchors JOIN directed ON text = anchor_text)
SELECT ult_problema, categoria AS categoria_problema,
       list_cosine_similarity(directed.embedding, anchors.embedding) AS similarity
FROM residual_texts
LEFT JOIN directed ON directed.text = ult_problema
LEFT JOIN anchors ON len(anchors.embedding) = len(directed.embedding)
QUALIFY row_number() OVER (PARTITION BY ult_problema ORDER BY similarity DESC, anchor_no) = 1
