"""DuckDB SQL reference queries for :mod:`postsieve.plans.vectors`."""

from postsieve.plans.common_sql import (
    BODIES,
    TERMS,
    embedding_ctes,
    labelled_records_cte,
)

EMBEDDING_VOCABULARY = f"""
WITH {BODIES}, {TERMS}
SELECT term AS word, count(*) AS n, term IN (SELECT word FROM word_vectors) AS has_vector
FROM terms GROUP BY term HAVING n >= 5
"""

EMBED_MAIL = f"WITH {BODIES}, {embedding_ctes(64)} SELECT mail_id, n_terms, n_known, feature FROM vectors"

VECTOR_COVERAGE_BY_BATCH = f"""
WITH {BODIES}, {embedding_ctes(32)}
SELECT batch_no, count(*) AS messages, sum(n_terms)::BIGINT AS n_terms,
    sum(n_known)::BIGINT AS n_known,
    coalesce(sum(n_known) / nullif(sum(n_terms), 0), 0) AS coverage,
    count(*) FILTER (n_known = 0) AS blind
FROM vectors GROUP BY batch_no
"""

FEATURIZE_FEED_STREAM = f"""
WITH {labelled_records_cte("train_lines")}, {embedding_ctes(32)}
SELECT line_id, pos, batch_start, feature, label FROM vectors
"""
