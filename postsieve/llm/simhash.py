"""Near-duplicate detection with SimHash (Charikar, 2002) and a meet-in-the-middle search.

Two fingerprints within Hamming distance ``radius`` share a variant about halfway between them. Each
distinct fingerprint emits all its variants within half the radius, the rows are shuffled by
variant, and colliding fingerprints are verified and linked. Only fingerprints close to a variant
can emit it, so group sizes are bounded regardless of how many documents are similar.

Generating variants is expensive, so fingerprints that cannot have a neighbour are pruned first.
"""

from collections.abc import Iterator
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    first,
    lit,
    xxhash64,
)

from postsieve.llm.components import connected_components
from postsieve.llm.positions import MAX_TASKS, repartition_for_explode
from postsieve.llm.rows import (
    pack_row_struct,
    document_key,
    row_number,
    unpack_row_struct,
)
from postsieve.operators.joins import join_salted
from postsieve.sources.workspace import Scratch, materialize

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
BITS = 64
SHINGLES_AT_A_TIME = 2**16
VARIANTS_PER_TASK = 2_000_000
# Key space per fingerprint. It is large because a chance collision costs hundreds of variants.
KEY_VALUES_EACH = 1_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased and words are split on ASCII whitespace. A text with too few words is treated as a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(BITS, np.int64)
    for batch in batched(hashes, SHINGLES_AT_A_TIME):
        bits = np.unpackbits(np.array(batch, "<u8").view(np.uint8)).reshape(-1, BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "little", signed=True)


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the smallest id in the connected component. Null, empty and blank texts have
    fingerprint 0 and are linked as usual. Duplicate rows are preserved. Rows with a null id still
    link other rows, and a component containing only null ids has a null ``component_id``.
    """
    return _with_representatives(docs, shingle_words, radius).select(
        "document.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per :func:`near_duplicate_groups` group.

    Null ids sort last, and ties are broken by a hash of the text.
    """
    grouped = _with_representatives(docs, shingle_words, radius)
    representatives = grouped.filter("document = leader").select("document").distinct()
    deduplicated = pack_row_struct(docs, document_key()).dropDuplicates(["document"])
    return unpack_row_struct(deduplicated.join(representatives, "document"))


def find_link_candidates(
    fingerprints: DataFrame, radius: int, scratch: Scratch
) -> DataFrame:
    """Filter a materialized table of distinct fingerprints to those that may have a neighbour.

    When fingerprints are split into blocks of bits, neighbours differ in at most ``radius`` blocks.
    Each way of omitting that many blocks gives a blocking key, so a fingerprint that shares none of
    its keys has no neighbour. The result is backed by ``scratch``.
    """
    masks = explode(lit(_build_key_masks(fingerprints.count(), radius))).alias("mask")
    masked = repartition_for_explode(fingerprints.select("fingerprint")).select(
        "fingerprint", masks
    )
    key = col("fingerprint").bitwiseAND(col("mask"))
    key_counts = masked.groupBy("mask", key.alias("key")).agg(F.count("*").alias("n"))
    # Materialize first: AQE splits skewed keys when joining a table, but not an aggregation.
    shared_keys = scratch.store(
        key_counts.filter("n > 1").selectExpr("mask AS key_mask", "key")
    )
    join_condition = (col("mask") == col("key_mask")) & (key == col("key"))
    # The number of shared keys grows with the corpus, so never broadcast them.
    candidates = masked.join(shared_keys.hint("merge"), join_condition, "semi")
    return scratch.store(candidates.select("fingerprint").distinct())


def _build_key_masks(count: int, radius: int) -> np.ndarray:
    """Build the key bitmasks, using the fewest blocks that distinguish ``count`` fingerprints.

    Each key covers at least roughly half of the bits, because unrelated texts also agree on many.
    More blocks give longer keys and more of them: a radius of 3 needs 20 keys for up to 4 million
    fingerprints and 56 for a billion.
    """
    n_blocks = max(2 * radius, 1)
    while 2 ** (BITS * (n_blocks - radius) / n_blocks) < count * KEY_VALUES_EACH:
        n_blocks += 1
    blocks = [
        2 ** (BITS * (i + 1) // n_blocks) - 2 ** (BITS * i // n_blocks)
        for i in range(n_blocks)
    ]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, n_blocks - radius)]
    return np.array(masks, np.uint64).astype(np.int64)


def link_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Return ``(fingerprint, hub)`` edges between fingerprints within ``radius`` bits.

    The input must be a materialized table of distinct fingerprints. Those that share a variant are
    linked to the one nearest to it (the hub) instead of pairwise. If the variant is the midpoint of
    two fingerprints, both are within the radius of the hub, so these edges produce the same
    connected components as the full set of pairs.
    """
    variant = col("fingerprint").bitwiseXOR(col("flips"))
    variants = _variants(fingerprints.select("fingerprint"), radius)
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        max(1 + variants.count() // VARIANTS_PER_TASK, parallelism), MAX_TASKS
    )
    variant_window = Window.partitionBy(variant).orderBy(
        bit_count("flips"), "fingerprint"
    )
    hub = first("fingerprint").over(
        variant_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    pairs = variants.repartition(n_partitions, variant).select(
        "fingerprint", hub.alias("hub")
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("hub")))
    return pairs.filter(distance.between(1, radius)).distinct()


def _variants(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Pair each ``fingerprint`` with every ``flips`` mask of at most ``radius // 2`` set bits.

    An odd radius requires one fingerprint in a pair to flip an extra bit. One of the two has the
    majority of the differing bits set, so only masks that clear set bits need the extra bit. For a
    radius of 3, this produces about 570 variants instead of 2,081 without missing any pair.
    """
    # Bits are chosen in ascending order. Index BITS is a sentinel for "no further flip".
    next_bit = expr(f"explode(sequence(least(bit + 1, {BITS}), {BITS}))")
    flipped = expr(f"flips | if(bit < {BITS}, shiftleft(1L, bit), 0L)")
    masks = repartition_for_explode(fingerprints).selectExpr(
        "fingerprint", "0L AS flips", "-1 AS bit"
    )
    for _ in range((radius + 1) // 2):
        masks = masks.withColumn("bit", next_bit).withColumn("flips", flipped)
    is_needed = f"bit_count(flips) <= {radius // 2} OR (fingerprint & flips) = flips"
    return masks.filter(is_needed).select("fingerprint", "flips")


def _with_representatives(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and ``leader`` (its group's min key)."""

    @arrow_udf("bigint")
    def fingerprint_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            fingerprints = [
                fingerprint(text.as_py() or b"", shingle_words) for text in texts
            ]
            yield pa.array(fingerprints, pa.int64())

    fingerprint_col = fingerprint_udf(col("text").cast("binary")).alias("fingerprint")
    with Scratch() as scratch:
        fingerprinted = docs.select(document_key(), "text").select(
            "document", fingerprint_col
        )
        rows = scratch.store(fingerprinted.select("*", row_number()))
        agg_exprs = [F.min("document").alias("first"), F.count("*").alias("n")]
        fingerprint_stats = scratch.store(rows.groupBy("fingerprint").agg(*agg_exprs))
        candidates = find_link_candidates(fingerprint_stats, radius, scratch)
        roots = connected_components(link_fingerprints(candidates, radius), scratch)
        representatives = scratch.store(
            _find_representatives(fingerprint_stats, roots, scratch)
        )
        joined = join_salted(rows, representatives, "fingerprint", xxhash64("row_no"))
        return materialize(joined.select("document", "fingerprint", "leader"))


def _find_representatives(
    fingerprints: DataFrame, roots: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its count ``n`` and its component's ``leader``."""
    linked = scratch.store(
        fingerprints.join(roots.toDF("fingerprint", "root"), "fingerprint")
    )
    agg_exprs = [F.min("first").alias("leader"), F.count("*").alias("n")]
    components = scratch.store(linked.groupBy("root").agg(*agg_exprs))
    members = linked.select("fingerprint", "root")
    joined = join_salted(members, components, "root", xxhash64("fingerprint"))
    return fingerprints.join(
        joined.select("fingerprint", "leader"), "fingerprint", "left"
    ).select("fingerprint", "n", coalesce("leader", "first").alias("leader"))
