"""DuckDB reference SQL for the experiments whose results can be reproduced exactly."""

from postsieve.plans.common_sql import TERMS, labelled_records_cte

TRAIN_NAIVE_BAYES_STREAM = f"""
WITH counts AS (
    WITH {labelled_records_cte("train_lines")}, {TERMS}
    SELECT term, count(*) FILTER (label = 0) AS ham, count(*) FILTER (label = 1) AS spam
    FROM terms JOIN messages USING (id) GROUP BY term
),
prior AS (
    WITH {labelled_records_cte("train_lines")}
    SELECT ln((count(*) FILTER (label = 1) + 1) / (count(*) FILTER (label = 0) + 1)) AS log_odds
    FROM messages
),
likelihoods AS (
    SELECT term, (ham + 1) / sum(ham + 1) OVER () AS in_ham,
        (spam + 1) / sum(spam + 1) OVER () AS in_spam
    FROM counts
),
tested AS (
    WITH {labelled_records_cte("test_lines")}, {TERMS}
    SELECT line_id, pos, label, coalesce(sum(ln(in_spam / in_ham)), 0) AS evidence
    FROM messages LEFT JOIN terms USING (id) LEFT JOIN likelihoods USING (term)
    GROUP BY line_id, pos, label
)
SELECT line_id, pos, label, log_odds + evidence AS score, (score > 0)::DOUBLE AS prediction
FROM tested, prior"""
