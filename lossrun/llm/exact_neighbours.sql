-- The five embeddings with the greatest cosine to each one whose id is a multiple of 50.
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
), scored AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
           list_cosine_similarity(query.vector, candidate.vector) AS score
    FROM usable AS query JOIN usable AS candidate ON query.vec_id <> candidate.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
