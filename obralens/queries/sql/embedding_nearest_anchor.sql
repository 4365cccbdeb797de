WITH usable AS (
    SELECT vec_id, label, [x::DOUBLE FOR x IN embedding IF isfinite(x)] AS vector
    FROM embeddings
    WHERE len(vector) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
anchors AS (
    SELECT label, arg_min(vector, vec_id) AS anchor
    FROM usable WHERE label IS NOT NULL GROUP BY label
),
best AS (
    SELECT vec_id, anchors.label AS predicted_label,
           list_cosine_similarity(vector, anchor) AS similarity
    FROM usable JOIN anchors ON len(anchor) = len(vector)
    QUALIFY row_number() OVER (
        PARTITION BY vec_id ORDER BY round(similarity, 12) DESC, predicted_label) = 1
)
SELECT vec_id, predicted_label, similarity FROM embeddings LEFT JOIN best USING (vec_id)
