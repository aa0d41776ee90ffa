import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import Broadcast

from postsieve.llm.decontamination import (
    decontaminate,
    find_contamination,
    get_longest_matches,
)
from postsieve.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_untouched,
    count_by_columns,
    documents,
    generate_text,
)


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def tokenize(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_overlaps(
    text: str | None, items: list, window: int
) -> tuple[int, set, dict]:
    words = tokenize(text)
    matched_positions = set()
    longest = {}
    word_positions = defaultdict(list)
    for pos, word in enumerate(words):
        word_positions[word].append(pos)
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for offset, first_word in enumerate(item_words):
            for pos in word_positions[first_word]:
                pairs = zip(
                    words[pos : pos + len(item_words)],
                    item_words[offset:],
                    strict=False,
                )
                length = [*(left == right for left, right in pairs), False].index(False)
                if length >= min(window, len(item_words)):
                    matched_positions.update(range(pos, pos + length))
                    longest[item_id] = min(longest.get(item_id, (0, 0)), (-length, pos))
    return len(words), matched_positions, longest


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffixes_are_sorted(symbols):
    terminated = [*symbols, 0]
    expected = sorted(range(len(terminated)), key=lambda start: terminated[start:])
    assert SuffixArray(np.array(terminated)).order.tolist() == expected


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 400, "shard_bytes": 500}])
def test_contamination_matches_brute_force(spark, sizes):
    rng = random.Random(1)

    def random_text(max_words: int) -> str:
        return " ".join(rng.choices(["a", "B,", "é", "7"], k=rng.randint(3, max_words)))

    items = [(i, random_text(16)) for i in range(14)] + [
        (3, random_text(16)),
        (None, random_text(16)),
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "WORD"),
        (23, "a " * 30),
        (24, generate_text(905, 60)),
    ]
    rows = (
        [(i, random_text(60)) for i in range(120)]
        + [(200, "A-" * 100)]
        + EDGE_CASE_DOCUMENTS
    )
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), window=5, **sizes
    )

    results = result_df.collect()
    assert len(results) == len(rows)
    for row in results:
        n_words, matched_positions, longest = brute_force_overlaps(row.text, items, 5)
        assert (row.n_words, row.n_hit) == (n_words, len(matched_positions))
        assert [pos for span in row.spans for pos in range(*span)] == sorted(
            matched_positions
        )
        assert {
            match.item_id: (-match.length, match.start) for match in row.matches
        } == longest
        assert len(row.matches) == len(longest)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    passage = [f"q{i}" for i in range(13)]
    rows = [
        (1, " ".join(passage + ["filler"] * 247)),
        (2, " ".join(passage + ["filler"] * 248)),
        (3, " ".join(passage[:12])),
        (4, " ".join(passage[12:])),
        (5, None),
    ]
    docs_df = documents(spark, rows)
    clean_df = decontaminate(docs_df, benchmark(spark, [(7, " ".join(passage))]))
    assert_columns_untouched(clean_df, docs_df)
    assert sorted(count_by_columns(clean_df, "doc_id")) == [(2,), (3,), (4,), (5,)]


def test_finds_longest_item_match_across_shards(spark):
    words = [f"q{i}" for i in range(3000)]
    rows = [
        (1, " ".join(words[:20])),
        (2, " ".join(["x", *words[5:]])),
        (3, " ".join(words[9:])),
    ]
    items_df = benchmark(spark, [(7, " ".join(words)), (8, "never seen")])
    result_df = find_contamination(documents(spark, rows), items_df, shard_bytes=1)
    assert [tuple(row) for row in get_longest_matches(result_df).collect()] == [
        (7, 2, 1, 2995, 3)
    ]


def test_supports_string_item_ids(spark):
    items = [
        ("quiz/7", "red fox"),
        ("007", "blue jay"),
        ("7", "jay"),
        (None, "fox"),
        ("x", "owl"),
    ]
    items_df = spark.createDataFrame(items, "item_id string, text string")
    [result] = find_contamination(
        documents(spark, [(1, "Red fox, blue jay")]), items_df
    ).collect()
    assert result.matches == [
        (None, 1, 1),
        ("007", 2, 2),
        ("7", 3, 1),
        ("quiz/7", 0, 2),
    ]


def test_destroys_all_but_last_benchmark_broadcast(spark, monkeypatch):
    destroy_calls, destroy = [], Broadcast.destroy
    monkeypatch.setattr(
        Broadcast, "destroy", lambda block: destroy_calls.append(destroy(block))
    )
    items_df = benchmark(spark, [(1, "one"), (2, "two"), (3, "three")])
    result_df = find_contamination(
        documents(spark, [(1, "one two three")]), items_df, block_bytes=1
    )
    assert (len(destroy_calls), result_df.first().n_hit) == (2, 3)


def test_empty_tables(spark):
    rows = [(1, "two words")]
    assert find_contamination(documents(spark, []), benchmark(spark, rows)).isEmpty()
    result_df = find_contamination(documents(spark, rows), benchmark(spark, []))
    assert list(count_by_columns(result_df, "n_words", "n_hit", "contaminated")) == [
        (2, 0, False)
    ]
