import random
from collections import Counter

from pyspark.sql.functions import lit

from postsieve.llm.line_dedup import remove_repeated_lines, trim_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_untouched,
    count_by_columns,
    documents,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def reference_line_dedup(rows: list) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, duplicate_indices = [] if text is None else text.split("\n"), set()
        for start in range(len(lines) - 2):
            window = tuple(lines[start : start + 3])
            if window in seen and "".join(window).strip():
                duplicate_indices.update(range(start, start + 3))
            seen.add(window)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(lines),
            len(duplicate_indices),
        )
    return Counter(results[row] for row in rows)


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\nc\nd\ny"),
        (3, "a\nb\nz"),
        (4, "p\nq\nr\np\nq\nr"),
    ]
    assert set(
        count_by_columns(remove_repeated_lines(documents(spark, rows)), *RESULT_COLUMNS)
    ) == {
        (1, "a\nb\nc\nd", 4, 0),
        (2, "x\ny", 6, 4),
        (3, "a\nb\nz", 3, 0),
        (4, "p\nq\nr", 6, 3),
    }


def test_skewed_corpus_matches_reference_implementation(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(1)
    lines = ["", " ", *"abcdefghij"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for i in range(300)]
    rows += [
        (1000 + i, f"own {i}\nall\nshare\nthis") for i in range(150)
    ] + EDGE_CASE_DOCUMENTS
    rows += [(2000, "\n\n\n\n\n"), (2001, "again\n" * 20_000)]
    deduped_df = remove_repeated_lines(documents(spark, rows))
    assert count_by_columns(deduped_df, *RESULT_COLUMNS) == reference_line_dedup(rows)


def test_trim_drops_only_documents_left_blank_by_deduplication(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\n"), (3, "a\nb\nc\nné"), (4, ""), (5, None)]
    docs_df = documents(spark, rows).withColumn("n_chars", lit(99).cast("bigint"))
    trimmed_df = trim_documents(docs_df)
    assert_columns_untouched(trimmed_df, docs_df)
    expected = {(1, "a\nb\nc", 99), (3, "né", 2), (4, "", 99), (5, None, 99)}
    assert set(count_by_columns(trimmed_df, "doc_id", "text", "n_chars")) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
