import math
from collections import Counter

import numpy as np
import pytest

from postsieve.llm import voronoi
from postsieve.llm.top_k import quantize, top_k_inner_products
from postsieve.sources.local import create_local_df
from tests.llm.corpus import count_by_columns

RANDOM = np.random.default_rng(1)
CLUSTERED = RANDOM.integers(-900, 900, (8, 12)).repeat(100, 0) + RANDOM.integers(
    9, size=(800, 12)
)
CASES = {
    "clusters": list(enumerate(CLUSTERED.tolist())),
    "unequal lengths": [
        (i, RANDOM.integers(-i - 1, i + 1, 5).tolist()) for i in range(400)
    ],
    "many ties": list(enumerate(RANDOM.integers(-1, 2, (400, 3)).tolist())),
    "one vector everywhere": [(i, [3, 4]) for i in range(300)],
    "beyond exact floats": [(i, [2**30 + i % 7, 2**30 - i]) for i in range(60)],
    "fewer rows than asked for": [(0, [1]), (1, [-1])],
    "odd rows": [
        *[
            (0, [0, 0]),
            (10, [1, 2, 3]),
            (10, [1, 2, 3]),
            (10, [5]),
            (20, []),
            (30, None),
        ],
        *[(40, [1, None]), (None, [9, 9]), (1, [2, 2]), (1, [2, 2]), (-3, [-4, 1])],
    ],
    "one id everywhere": [(0, [100, i]) for i in range(30)]
    + [(i, [-i, 0]) for i in range(1, 9)],
    "no queries": [(1, [1, 2])],
    "no rows": [],
}


def table(spark, rows):
    records = [
        {"vec_id": id_, "vector": vector, "cell": 1, "score": 2} for id_, vector in rows
    ]
    return create_local_df(
        spark, records, "vec_id bigint, vector array<bigint>, cell int, score int"
    )


def brute_force_top_k(rows: list, k: int) -> Counter:
    valid_rows = [
        (id_, tuple(v)) for id_, v in rows if v is not None and None not in [id_, *v]
    ]
    results = Counter()
    for query_id, query in {row for row in valid_rows if row[0] % 10 == 0}:
        scores = [
            (-sum(map(int.__mul__, query, v)), id_)
            for id_, v in valid_rows
            if id_ != query_id
        ]
        for rank, (neg_score, id_) in enumerate(sorted(scores)[:k], 1):
            results[query_id, rank, id_, -neg_score] += 1
    return results


@pytest.mark.parametrize("case", CASES)
def test_top_k_matches_brute_force(spark, case):
    df = table(spark, CASES[case])
    queries = df.filter("vec_id % 10 = 0")
    result = top_k_inner_products(queries, df, 5, tile_queries=24, tile_rows=150)
    assert count_by_columns(result, *result.columns) == brute_force_top_k(
        CASES[case], 5
    )


def test_clustered_vectors_are_replicated_only_to_nearby_groups(spark):
    df = table(spark, CASES["clusters"]).select("vec_id", "vector")
    queries = df.filter("vec_id % 4 = 0")
    cells = voronoi.Cells.fit(queries, df)
    groups = voronoi.plan_groups(
        cells, cells.assign(queries, is_query=True), df, 5, size=1
    )
    assert (
        voronoi.replicate_to_groups(cells, groups, df).count() < 800 * len(groups) / 4
    )


def test_rejects_vectors_whose_scores_would_overflow(spark):
    df = table(spark, [(0, [2**40]), (1, [2**40])])
    with pytest.raises(ValueError, match="64 bits"):
        top_k_inner_products(df, df, 1)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    row = {"v": [0.5, -0.0001, math.nan, math.inf, -math.inf, None]}
    vectors = create_local_df(spark, [row], "v array<float>")
    assert vectors.select(quantize("v", 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
        None,
    ]
