WITH quantized AS (
    SELECT vec_id, [floor(256 * CAST(part AS DOUBLE)) FOR part IN embedding] AS parts
    FROM embeddings
    WHERE len([part FOR part IN embedding IF isfinite(part)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, item.vec_id, CAST(list_inner_product(query.parts, item.parts) AS BIGINT) AS score
    FROM quantized query JOIN quantized item ON item.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
