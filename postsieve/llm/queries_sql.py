"""Simple reference implementations in DuckDB SQL that define the expected output of some queries.

They assume that ids are unique and non-null.
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM split WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT side, id, size, unnest(list_transform(range(1, len(words) - size + 2),
        lambda i: {start: i, phrase: words[i:i + size - 1]}), max_depth := 2)
    FROM split JOIN sizes ON side = 'document' OR size = least(len(words), 13)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS place
    FROM windows d JOIN windows i USING (phrase) WHERE d.side = 'document' AND i.side = 'item'
), found AS (
    SELECT id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN found USING (id) WHERE side = 'document'
"""

DEDUPLICATE_LINES = r"""
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents
), windows AS (
    SELECT doc_id, unnest(list_transform(range(1, len(lines) - 1),
        lambda i: {start: i, passage: array_to_string(lines[i:i + 2], chr(10))}), max_depth := 2)
    FROM split
), later AS (
    SELECT doc_id, start FROM windows WHERE regexp_matches(passage, '[^\x09-\x0D ]')
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1
), cuts AS (
    SELECT doc_id, list_distinct(flatten(list(range(start, start + 3)))) AS covered
    FROM later GROUP BY doc_id
)
SELECT doc_id,
    CASE WHEN lines IS NOT NULL THEN coalesce(array_to_string(list_filter(lines,
        lambda line, i: NOT list_contains(coalesce(covered, []), i)), chr(10)), '') END AS text,
    coalesce(len(lines), 0) AS n_lines, coalesce(len(covered), 0) AS n_removed
FROM split LEFT JOIN cuts USING (doc_id)
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""
