import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from postsieve.llm import simhash
from postsieve.llm.components import connected_components
from postsieve.sources.local import create_local_df
from postsieve.sources.workspace import Scratch
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_untouched,
    count_by_columns,
    documents,
    generate_text,
)


def to_signed_int64(bits: int) -> int:
    return bits - 2**64 * (bits >> 63)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    set_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in set_bits))


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(fingerprints: set[int], radius: int) -> dict:
    edges = (
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    )
    return reference_connected_components(fingerprints, edges)


@settings(deadline=None)
@given(st.text(st.sampled_from("aAbÉé \t\n\x0b\x1c\x85\xa0"), max_size=30))
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_linked_components_match_brute_force(spark, radius):
    rng, fingerprints = random.Random(radius), set()
    for base in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(120))]:
        for _ in range(5):
            fingerprints.add(to_signed_int64(base))
            base ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
    fingerprints |= {to_signed_int64(rng.getrandbits(12) << 52) for _ in range(40)}
    df = create_local_df(
        spark, [{"fingerprint": bits} for bits in fingerprints], "fingerprint bigint"
    )
    edges = simhash.link_fingerprints(df, radius).collect()
    assert all(0 < distance(*edge) <= radius for edge in edges)
    assert reference_connected_components(fingerprints, edges) == brute_force_clusters(
        fingerprints, radius
    )


def collect_candidates(spark, fingerprints: set[int], radius: int) -> Counter:
    rows = [{"fingerprint": bits} for bits in fingerprints]
    df = create_local_df(spark, rows, "fingerprint bigint")
    with Scratch() as scratch:
        return Counter(
            row[0]
            for row in simhash.find_link_candidates(df, radius, scratch).collect()
        )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_candidates_include_all_neighbours_and_exclude_unrelated_fingerprints(
    spark, radius
):
    rng, neighbours = random.Random(radius), set()
    for base in [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(500))]:
        flipped = base ^ sum(1 << bit for bit in rng.sample(range(64), radius))
        if flipped != base:
            neighbours |= {to_signed_int64(base), to_signed_int64(flipped)}
    unrelated = {to_signed_int64(rng.getrandbits(64)) for _ in range(300)}
    assert collect_candidates(spark, neighbours | unrelated, radius) == Counter(
        neighbours
    )


def test_hot_key_emits_each_candidate_once(spark):
    fingerprints = {
        to_signed_int64(0xABCDEF12 << 32 | low_bits) for low_bits in range(5000)
    }
    assert collect_candidates(spark, fingerprints, 3) == Counter(fingerprints)


@pytest.mark.parametrize("count", [0, 10**6, 10**8, 10**9, 10**10])
def test_key_masks_tolerate_three_bit_flips_and_bound_collisions(count):
    masks = [mask % 2**64 for mask in simhash._build_key_masks(count, 3).tolist()]
    for flips in map(sum, combinations([1 << bit for bit in range(64)], 3)):
        assert not all(mask & flips for mask in masks)
    expected_collisions = sum(count / 2 ** mask.bit_count() for mask in masks)
    assert expected_collisions < 0.1


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(24), 24)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(300, 700)),
    ]
    rows = [{"a": a, "b": b} for a, b in [*edges, (999, 999), (998, None)]]
    with Scratch() as scratch:
        roots = connected_components(
            create_local_df(spark, rows, "a int, b int"), scratch
        ).collect()
    assert dict(roots) == dict.fromkeys(path, 0) | dict.fromkeys(range(300, 700), 300)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return (doc_id, text, fingerprint, root) rows; root is the cluster's minimum fingerprint."""
    rows = [
        (10 * i + j, generate_text(i, 400) + " end" * j)
        for i in range(12)
        for j in range(4)
    ]
    rows += [(2000 + i, "a third of all rows") for i in range(40)] + EDGE_CASE_DOCUMENTS
    fingerprints = {text: reference_fingerprint(text) for _, text in rows}
    roots = brute_force_clusters(set(fingerprints.values()), 3)
    assert len(set(roots.values())) < len(roots)
    return [
        (doc_id, text, fingerprints[text], roots[fingerprints[text]])
        for doc_id, text in rows
    ]


def min_id_in_cluster(corpus: list[tuple], root: int) -> int | None:
    return min(
        (row[0] for row in corpus if row[3] == root and row[0] is not None),
        default=None,
    )


def test_component_id_is_min_doc_id_in_group(spark, corpus):
    groups = simhash.near_duplicate_groups(
        documents(spark, [row[:2] for row in corpus])
    )
    expected = Counter(
        (id_, bits, min_id_in_cluster(corpus, root)) for id_, _, bits, root in corpus
    )
    assert count_by_columns(groups, "doc_id", "fingerprint", "component_id") == expected


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    docs = documents(spark, [row[:2] for row in corpus])
    deduped_df = simhash.drop_near_duplicates(docs)
    assert_columns_untouched(deduped_df, docs)
    roots = {row[3] for row in corpus}
    assert count_by_columns(deduped_df, "doc_id") == Counter(
        (min_id_in_cluster(corpus, root),) for root in roots
    )


def test_documents_without_neighbours_are_kept_and_emit_no_variants(
    spark, corpus, monkeypatch
):
    expanded_fingerprints = set()
    original_variants = simhash._variants

    def variants_spy(fingerprints, radius):
        expanded_fingerprints.update(row.fingerprint for row in fingerprints.collect())
        return original_variants(fingerprints, radius)

    monkeypatch.setattr(simhash, "_variants", variants_spy)
    groups = simhash.near_duplicate_groups(documents(spark, EDGE_CASE_DOCUMENTS))
    edge_cases = [row for row in corpus if row[:2] in EDGE_CASE_DOCUMENTS]
    expected = Counter(
        (id_, bits, min_id_in_cluster(edge_cases, root))
        for id_, _, bits, root in edge_cases
    )
    assert count_by_columns(groups, "doc_id", "fingerprint", "component_id") == expected
    assert not expanded_fingerprints


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
