"""DuckDB SQL reference queries for :mod:`postsieve.plans.terms`."""

from postsieve.plans.common_sql import (
    BODIES,
    LABELLED_MAIL,
    TERMS,
    TOKENS,
    labelled_records_cte,
)

_VOCABULARY = f"""{TERMS},
vocabulary AS (
    SELECT term, count(*) AS n, count(DISTINCT id) AS df,
        (row_number() OVER (ORDER BY n DESC, term) - 1)::INT AS term_index,
        ln(((SELECT count(*) FROM messages) + 1) / (df + 1)) AS idf
    FROM terms GROUP BY term QUALIFY term_index < 262144
),
weighted AS (
    SELECT id, term, term_index, count(*) AS tf, tf * idf AS weight
    FROM terms JOIN vocabulary USING (term) GROUP BY id, term, term_index, idf
)"""

TOKENIZE_MAIL = f"SELECT mail_id, {TOKENS} AS tokens FROM mail WHERE text IS NOT NULL"

REMOVE_STOP_WORDS = f"""
SELECT mail_id, list_filter(tokens, lambda token: NOT list_contains(stop_list, token)) AS terms,
    (len(tokens) - len(terms))::INT AS removed
FROM (
    SELECT *, (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stop_list
    FROM ({TOKENIZE_MAIL})
)
"""

COUNT_VOCABULARY = (
    f"WITH {BODIES}, {_VOCABULARY} SELECT term, term_index, n FROM vocabulary"
)

TERM_COUNTS = (
    f"WITH {BODIES}, {_VOCABULARY} SELECT id AS mail_id, term, tf FROM weighted"
)

IDF_WEIGHTS = f"WITH {BODIES}, {_VOCABULARY} SELECT term, df, idf FROM vocabulary"

TF_IDF_WEIGHTS = (
    f"WITH {BODIES}, {_VOCABULARY} SELECT id AS mail_id, term, weight FROM weighted"
)

ASSEMBLE_TFIDF_FEATURES = f"""
WITH {LABELLED_MAIL}, {_VOCABULARY},
entries AS (
    SELECT id, term_index, weight FROM weighted
    UNION ALL
    SELECT id, (SELECT count(*)::INT FROM vocabulary), length(text) FROM messages
)
SELECT mail_id, label, (SELECT count(*)::INT + 1 FROM vocabulary) AS size,
    coalesce(list(term_index ORDER BY term_index) FILTER (weight <> 0), []) AS indices,
    coalesce(list(weight ORDER BY term_index) FILTER (weight <> 0), []) AS weights
FROM messages JOIN entries USING (id)
GROUP BY mail_id, label
"""

VOCABULARY_BY_BATCH = f"""
WITH {BODIES}, {TERMS},
uses AS (
    SELECT id, batch_no, term, min(batch_no) OVER (PARTITION BY term) AS first_batch
    FROM messages LEFT JOIN terms USING (id)
)
SELECT batch_no, count(DISTINCT id) AS messages, count(DISTINCT term) AS width,
    count(DISTINCT term) FILTER (first_batch = batch_no) AS new_terms,
    (sum(new_terms) OVER (ORDER BY batch_no))::BIGINT AS total_terms
FROM uses GROUP BY batch_no
"""

TFIDF_FROZEN_STREAM = f"""
WITH frozen AS ({IDF_WEIGHTS}), {labelled_records_cte("test_lines")}, {TERMS}
SELECT line_id, pos, term, count(*) * idf AS weight
FROM messages JOIN terms USING (id) JOIN frozen USING (term)
GROUP BY line_id, pos, term, idf
"""

VOCABULARY_UPSERT_STREAM = f"""
WITH {labelled_records_cte("train_lines")}, {TERMS}
SELECT term, count(*) AS n, count(DISTINCT id) AS df,
    min(received_at) AT TIME ZONE 'UTC' AS first_seen,
    max(received_at) AT TIME ZONE 'UTC' AS last_seen
FROM messages JOIN terms USING (id) GROUP BY term
"""

# Exact counts used to validate the two approximate queries.
DISTINCT_TERMS_BY_SCOPE = f"""
WITH {BODIES}, {TERMS}
SELECT coalesce(batch_no::VARCHAR, 'all') AS scope, count(term) AS n_terms,
    count(DISTINCT term) AS distinct_terms
FROM messages LEFT JOIN terms USING (id) GROUP BY ROLLUP (batch_no)
"""

TERM_COUNTS_BY_CLASS = f"""
WITH {labelled_records_cte("train_lines")}, {TERMS}
SELECT class, term, count(*) AS n, (sum(n) OVER (PARTITION BY class))::BIGINT AS total
FROM messages JOIN terms USING (id) GROUP BY class, term
"""
