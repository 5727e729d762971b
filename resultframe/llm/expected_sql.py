"""Brute-force DuckDB reference queries that define the expected results, assuming unique ids."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id,
        coalesce(list_sum(list_transform(list_zip(q.weights, v.weights), lambda p: p[1] * p[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other_id) AS component_id, min(other_id) = doc_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id, size
"""

COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), places AS (
    SELECT lang, words, unnest(range(1, len(words) + 1)) AS place
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), counts AS MATERIALIZED (
    SELECT lang, words[place : place + size - 1] AS words, count(*) AS f
    FROM places, range(1, 6) AS sizes(size) WHERE place + size - 1 <= len(places.words) GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
), candidates AS MATERIALIZED (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE len(words) > 1 AND f >= 100
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates own
    WHERE NOT EXISTS (
        SELECT 1 FROM candidates longer
        WHERE longer.lang = own.lang AND len(longer.words) > len(own.words) AND longer.a >= own.a
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
), scored AS (
    SELECT cuts.lang, phrase, a, head.f AS l, tail.f AS r, n,
        (1000::HUGEINT * a * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts JOIN totals USING (lang)
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
"""
