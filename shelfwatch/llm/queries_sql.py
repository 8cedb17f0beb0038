"""DuckDB equivalents of ``queries``, limited to the results and columns that can be expressed in SQL."""

_WORDS_CTE = r"""
words AS (
    SELECT *, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS written,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS lowered
    FROM documents
)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_WORDS_CTE},
places AS (SELECT doc_id, len(lowered) AS n, unnest(lowered) AS word, unnest(range(len(lowered))) AS place FROM words),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM places WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place = 0 OR place + 3 <= n
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT shared.doc_id, other_id, common = a.size AND common = b.size AS equal
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * common >= 90 * (a.size + b.size - common)
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, size AS n_shingles,
       (SELECT min(other_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       coalesce((SELECT min(other_id) FROM links WHERE links.doc_id = sizes.doc_id AND equal), doc_id) AS class_id
FROM sizes
"""

TEXT_STATISTICS = rf"""
WITH {_WORDS_CTE},
places AS (SELECT doc_id, unnest(written) AS word, unnest(range(len(written))) AS place FROM words),
runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS run
    FROM places WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY run IS NOT NULL
),
repeated AS (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS word FROM repeated) GROUP BY doc_id
),
lined AS (
    SELECT *, list_filter(
        string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM words
)
SELECT doc_id, len(written) AS n_words, coalesce(length(array_to_string(written, '')), 0) AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.steps, v.steps)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

# DuckDB has no built-in crc32; register it as a UDF before running this query.
WORD_SCORES = f"""
WITH {_WORDS_CTE},
tokens AS (SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out, unnest(lowered || [' ']) AS token FROM words),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT coalesce(sum(n), 0) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (SELECT coalesce(sum(n + 1), 0) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

_ASSIGN_STEP_CTE = """
assigned{done} AS (
    SELECT vec_id, steps, cluster, centroid,
           list_sum(list_transform(steps, lambda x, i: (x - centroid[i]) * (x - centroid[i])))::BIGINT AS distance
    FROM vectors, centroids{done} QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, cluster) = 1
)"""

_UPDATE_STEP_CTE = """
means{done} AS (
    SELECT cluster, place, floor(sum(x) / count(*))::BIGINT AS mean
    FROM (SELECT cluster, unnest(steps) AS x, unnest(range(64)) AS place FROM assigned{done}) GROUP BY ALL
),
centroids{next} AS (
    SELECT cluster, coalesce(moved, centroid) AS centroid FROM centroids{done}
    LEFT JOIN (SELECT cluster, list(mean ORDER BY place) AS moved FROM means{done} GROUP BY ALL) USING (cluster)
)"""

EMBEDDING_CLUSTERS = f"""
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id,
           list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS steps
    FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
centroids0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id), steps) - 1)::INT AS cluster, steps AS centroid
    FROM vectors QUALIFY cluster < 16
),
{"".join(f"{_ASSIGN_STEP_CTE},{_UPDATE_STEP_CTE},".format(done=iteration, next=iteration + 1) for iteration in range(3))}
{_ASSIGN_STEP_CTE.format(done=3)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned3
"""

TRAINING_TRIPLES = """
WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS MATERIALIZED (
    SELECT a.vec_id AS anchor_id, v.vec_id, a.label = v.label AS alike,
           list_inner_product(a.steps, v.steps)::BIGINT AS score
    FROM vectors a JOIN vectors v ON a.vec_id != v.vec_id WHERE a.vec_id % 50 = 0
),
positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
       (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT alike AND 100 * score BETWEEN 50 * positive_score AND 95 * positive_score QUALIFY rank <= 3
"""
