"""DuckDB reference SQL for the queries in :mod:`postsieve.plans.corpus`."""

from postsieve.plans.common_sql import LABELLED_MAIL, METRICS

_LABEL_INDEX_CTES = """
complete AS (SELECT * FROM mail WHERE text IS NOT NULL AND class IS NOT NULL),
overall AS (
    SELECT class, (row_number() OVER (ORDER BY count(*) DESC, class) - 1)::DOUBLE AS label
    FROM complete GROUP BY class
)"""

DROP_INCOMPLETE_MAIL = """
SELECT mail_id, text, class FROM mail WHERE text IS NOT NULL AND class IS NOT NULL
"""

PREVIEW_MAIL = """
SELECT mail_id, CASE WHEN length(text) > 20 THEN left(text, 17) || '...' ELSE text END AS snippet,
    class
FROM mail WHERE text IS NOT NULL AND class IS NOT NULL ORDER BY mail_id LIMIT 20
"""

INDEX_LABELS = f"""
WITH {_LABEL_INDEX_CTES}
SELECT mail_id, class, label FROM complete JOIN overall USING (class)
"""

INDEX_LABELS_PER_BATCH = f"""
WITH {_LABEL_INDEX_CTES},
own AS (
    SELECT batch_no, class, count(*) AS n,
        (row_number() OVER (PARTITION BY batch_no ORDER BY n DESC, class) - 1)::DOUBLE AS label
    FROM complete GROUP BY batch_no, class
)
SELECT own.*, overall.label AS overall_label, own.label <> overall.label AS differs
FROM own JOIN overall USING (class)
"""

MESSAGE_LENGTH = """
SELECT mail_id, class, length(text)::INT AS length FROM mail WHERE text IS NOT NULL
"""

BASELINE_METRICS = f"""
WITH {LABELLED_MAIL},
classes AS (
    SELECT count(*) FILTER (label = 0) AS ham, count(*) FILTER (label = 1) AS spam FROM messages
),
answers (baseline, tn, fp, fn, tp, majority) AS (
    SELECT 'always_ham', ham, 0, spam, 0, ham >= spam FROM classes
    UNION ALL
    SELECT 'always_spam', 0, ham, 0, spam, ham < spam FROM classes
)
SELECT baseline, tn, fp, fn, tp, {METRICS}, majority FROM answers
"""
