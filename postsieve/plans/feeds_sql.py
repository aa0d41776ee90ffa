"""DuckDB reference SQL for the queries in :mod:`postsieve.plans.feeds`."""

from postsieve.plans.common_sql import records

DECODE_ENVELOPES = f"""
WITH {records("train_lines")}
SELECT line_id, pos, n_fields, subject, text, class FROM records
"""

QUARANTINE_BAD_RECORDS = f"""
WITH {records("train_lines")}
SELECT line_id, -1 AS pos, 'malformed_line' AS reason, value AS raw
FROM lines WHERE elements IS NULL
UNION ALL
SELECT line_id, pos,
    CASE WHEN n_fields < 3 THEN 'short_record'
         WHEN text IS NULL THEN 'null_body'
         WHEN class NOT IN ('ham', 'spam') THEN 'unknown_class' END AS reason,
    coalesce(record::VARCHAR, 'null')
FROM records WHERE reason IS NOT NULL
"""


def _build_ingest_sql(feed: str) -> str:
    return f"""(
WITH {records(f"{feed}_lines")}
SELECT '{feed}' AS feed, line_id, pos, received_at AT TIME ZONE 'UTC' AS received_at,
    subject, text, class
FROM records
WHERE n_fields >= 3 AND text IS NOT NULL AND (class IS NULL OR class IN ('ham', 'spam'))
)"""


INGEST_FEEDS_STREAM = (
    f"{_build_ingest_sql('train')} UNION ALL {_build_ingest_sql('test')}"
)

FEED_BATCH_COUNTS_STREAM = f"""
WITH {records("train_lines")}
SELECT date_trunc('second', lines.received_at AT TIME ZONE 'UTC') AS batch_start,
    count(DISTINCT line_id) AS lines,
    count(*) FILTER (elements IS NULL) AS malformed,
    count(pos) AS records,
    count(text) FILTER (class IN ('ham', 'spam')) AS usable,
    count(text) FILTER (class = 'spam') AS spam
FROM lines LEFT JOIN records USING (line_id)
GROUP BY batch_start
"""
