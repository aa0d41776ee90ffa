"""Pieces of DuckDB SQL that the statements of several queries share.

Most are common table expressions. They compute everything the plain way, for instance by building
each message's whole vector before scoring it, so that they check the shortcuts the queries take.
"""

BODIES = """
messages AS (
    SELECT mail_id AS id, *, CASE class WHEN 'ham' THEN 0 WHEN 'spam' THEN 1 END::DOUBLE AS label
    FROM mail WHERE text IS NOT NULL
)"""

LABELLED_MAIL = """
messages AS (
    SELECT mail_id AS id, *, (class = 'spam')::DOUBLE AS label
    FROM mail WHERE text IS NOT NULL AND class IN ('ham', 'spam')
)"""

VECTORS = """
vectors AS (
    SELECT * REPLACE (feature::DOUBLE[] AS feature) FROM feature_rows
    WHERE len(feature) = 32 AND len(list_filter(feature, lambda x: isfinite(x))) = 32
)"""

LABELLED_VECTORS = """
vectors AS (
    SELECT * REPLACE (feature::DOUBLE[] AS feature) FROM feature_rows
    WHERE len(feature) = 32 AND len(list_filter(feature, lambda x: isfinite(x))) = 32
      AND label IN (0, 1)
)"""

TOKENS = r"""
    CASE WHEN regexp_full_match(text, '[ \t\n\v\f\r]+') THEN []::VARCHAR[]
    ELSE string_split(rtrim(regexp_replace(lower(text), '[\t\n\v\f\r]', ' ', 'g'), ' '), ' ') END"""

METRICS = """
    coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""


def cells(threshold: str = "0") -> str:
    """The four cells as aggregates over ``label`` and ``score``."""
    return f"""
    count(*) FILTER (label = 0 AND score <= {threshold}) AS tn,
    count(*) FILTER (label = 0 AND score > {threshold}) AS fp,
    count(*) FILTER (label = 1 AND score <= {threshold}) AS fn,
    count(*) FILTER (label = 1 AND score > {threshold}) AS tp"""


def records(table: str) -> str:
    """``lines``, whose ``elements`` are null if the line is malformed, and their ``records``."""
    return f"""
documents AS (
    SELECT *, CASE WHEN json_valid(value) THEN value ELSE 'null' END::JSON AS document
    FROM (SELECT DISTINCT * FROM {table})
),
lines AS (
    SELECT line_id, received_at, value,
        CASE WHEN json_type(document) = 'ARRAY'
              AND list_has_all(['ARRAY', 'NULL'], json_type(document, '$[*]'))
        THEN json_extract(document, '$[*]') END AS elements
    FROM documents
),
records AS (
    SELECT *, coalesce(json_array_length(record), 0)::INT AS n_fields,
        record ->> 0 AS subject, record ->> 1 AS text, record ->> 2 AS class
    FROM (
        SELECT line_id, received_at, unnest(range(len(elements)))::INT AS pos,
            unnest(elements) AS record
        FROM lines
    )
)"""


def labelled_records_cte(table: str) -> str:
    """``messages``: the ham and spam records of a feed."""
    return f"""{records(table)},
messages AS (
    SELECT line_id || ':' || pos AS id, line_id, pos, received_at, text, class,
        date_trunc('second', received_at AT TIME ZONE 'UTC') AS batch_start,
        (class = 'spam')::DOUBLE AS label
    FROM records WHERE text IS NOT NULL AND class IN ('ham', 'spam')
)"""


TERMS = f"""
terms AS (
    SELECT * FROM (SELECT id, unnest({TOKENS}) AS term FROM messages)
    WHERE term NOT IN (SELECT lower(word) FROM stop_words)
)"""


def embedding_ctes(dim: int) -> str:
    """``terms``, and ``vectors``: the ``messages`` with their mean word vector as ``feature``."""
    sums = ", ".join(f"sum(vector_{dim}[{i}]::DOUBLE)" for i in range(1, dim + 1))
    return f"""{TERMS},
summed AS (
    SELECT id, count(term) AS n_terms, count(word) AS n_known, [{sums}] AS total
    FROM messages LEFT JOIN terms USING (id) LEFT JOIN word_vectors ON term = word
    GROUP BY id
),
vectors AS (
    SELECT messages.* EXCLUDE (text), n_terms::INT AS n_terms, n_known::INT AS n_known,
        list_transform(total, lambda x: coalesce(x / n_terms, 0)) AS feature
    FROM messages JOIN summed USING (id)
)"""


def scoring_ctes(dim: int, algo: str | None = None, versions: int | None = 1) -> str:
    """``models``, the last ``versions`` of each classifier, and the ``scored`` vectors."""
    of_algo = f"AND algo = '{algo}'" if algo else ""
    recent = f"QUALIFY age <= {versions}" if versions else ""
    return f"""
models AS (
    SELECT *, row_number() OVER (PARTITION BY algo ORDER BY save_id DESC) AS age
    FROM linear_models WHERE committed AND dim = {dim} {of_algo} {recent}
),
scored AS (
    SELECT vectors.* EXCLUDE (feature), algo, save_id, age,
        list_dot_product(weights, feature) + intercept AS score,
        CASE WHEN score > 0 THEN 'spam' ELSE 'ham' END AS verdict
    FROM vectors JOIN models ON dim = len(feature)
)"""


def cluster_assignment_ctes(dim: int) -> str:
    """``model``, the latest cluster model, and ``vectors`` as ``assigned`` by it."""
    return f"""
model AS (
    SELECT * FROM cluster_models WHERE committed AND dim = {dim} ORDER BY save_id DESC LIMIT 1
),
assigned AS (
    SELECT vectors.* EXCLUDE (feature),
        list_dot_product(axis_1, feature) AS x1, list_dot_product(axis_2, feature) AS x2,
        pow(x1 - centres[1].x1, 2) + pow(x2 - centres[1].x2, 2) AS to_first,
        pow(x1 - centres[2].x1, 2) + pow(x2 - centres[2].x2, 2) AS to_second,
        (to_second < to_first)::INT AS cluster, least(to_first, to_second) AS dist2
    FROM vectors JOIN model ON dim = len(feature)
)"""
