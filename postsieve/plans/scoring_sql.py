"""DuckDB SQL reference queries for :mod:`postsieve.plans.scoring`."""

from postsieve.plans.common_sql import (
    BODIES,
    LABELLED_MAIL,
    TERMS,
    embedding_ctes,
    records,
    scoring_ctes,
)

CLASSIFY_MAIL = f"""
WITH {BODIES}, {embedding_ctes(128)}, {scoring_ctes(128, "svm")}
SELECT mail_id, save_id, score, verdict FROM scored
"""

CLASSIFY_FEED_STREAM = f"""
WITH {records("test_lines")},
messages AS (
    SELECT line_id || ':' || pos AS id, line_id, pos, text FROM records
    WHERE n_fields >= 3 AND text IS NOT NULL AND (class IS NULL OR class IN ('ham', 'spam'))
), {embedding_ctes(32)}, {scoring_ctes(32, "perceptron")}
SELECT line_id, pos, score, verdict FROM scored
"""

RESCORE_MAIL_MERGE = f"""
WITH {BODIES}, {embedding_ctes(32)}, {scoring_ctes(32, "perceptron", versions=2)}
SELECT mail_id, older.score AS old_score, newer.score AS new_score, newer.verdict AS new_verdict
FROM scored AS older JOIN scored AS newer USING (mail_id)
WHERE older.age = 2 AND newer.age = 1 AND older.verdict <> newer.verdict
"""

ERRORS_BY_SUBJECT = f"""
WITH {LABELLED_MAIL}, {embedding_ctes(32)}, {scoring_ctes(32, "passive_aggressive")}
SELECT coalesce(subject, '') AS subject, count(*) AS n,
    count(*) FILTER (verdict <> class AND class = 'ham') AS fp,
    count(*) FILTER (verdict <> class AND class = 'spam') AS fn,
    min(mail_id) FILTER (verdict <> class) AS example_id
FROM scored GROUP BY 1 HAVING fp + fn > 0
"""

WORD_INFLUENCE = f"""
WITH {BODIES}, {TERMS},
shares AS (SELECT term AS word, 1 / count(*) OVER (PARTITION BY id) AS share FROM terms),
leans AS (
    SELECT word, list_dot_product(vector_128::DOUBLE[], (
        SELECT arg_max(weights, save_id) FROM linear_models
        WHERE committed AND algo = 'svm' AND dim = 128
    )) AS lean
    FROM word_vectors
)
SELECT word, count(*) AS n, lean, lean * sum(share) AS influence
FROM shares JOIN leans USING (word) GROUP BY word, lean
"""
