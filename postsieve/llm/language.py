"""Compression-based language identification (Teahan, 2000; Benedetto et al., 2002).

Each language is modeled as a Zstandard raw-content dictionary of its most frequent words. A text
is compressed with every dictionary and assigned the language with the smallest compressed size. If
the runner-up is close, the text is rejected as multilingual, in an unknown language or too short.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from postsieve.llm.rows import pack_row_struct, unpack_row_struct
from postsieve.sources.local import collect_at_most

UNDETERMINED = "und"
MIN_MARGIN = 0.01
MAX_LANGUAGES = 1_000
SAMPLE_TEXTS = 1_000
DICTIONARY_BYTES, STRIPE_BYTES = 64 * 2**10, 2**10
LETTER = r"\p{L}"
# Longer runs of letters are split: they are either not words or from a script without spaces.
DICTIONARY_WORD = r"[\p{L}\p{M}]{1,24}"

# Lower levels prefer in-text matches over dictionary matches and are much less discriminative.
LEVEL = 6
MIN_MATCH_BYTES = 4
TYPICAL_FRAME_BYTES = 4_096
# Start a new frame after this many words, so that a long text does not mostly match against itself.
FRAME_WORDS = 256
# Zstandard stores barely compressible input raw and skips trailing bytes when matching. Padding
# lets very short texts produce a usable signal.
PADDING = b" " + bytes(64)

_LETTERS_ONLY_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one compression dictionary per language."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        *,
        sample_texts: int = SAMPLE_TEXTS,
        dictionary_bytes: int = DICTIONARY_BYTES,
    ) -> "LanguageModel":
        """Fit on the ``text`` and ``lang`` of at most ``sample_texts`` documents per language.

        Texts are hashed into ``sample_texts`` buckets and the minimum hash in each is sampled, so
        duplicates and row order do not affect the result. Rows with a null language or no letters
        are ignored.
        """
        collect_at_most(labelled.select("lang").distinct(), MAX_LANGUAGES, "languages")
        valid_df = labelled.filter(col("lang").isNotNull() & col("text").rlike(LETTER))
        sample_df = _sample_per_language(valid_df.select("lang", "text"), sample_texts)
        # Matches near the end of a dictionary are cheapest to encode, so frequent words go last.
        content = array_join(sort_array(collect_list(struct("n", "word")))["word"], " ")
        dictionaries_df = (
            _get_top_words(sample_df, dictionary_bytes).groupBy("lang").agg(content)
        )
        return cls(
            {
                lang: f" {words} ".encode()
                for lang, words in sorted(dictionaries_df.collect())
            }
        )

    def identify(self, docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
        """Add the predicted language ``lang_pred``, its margin ``score``, and a ``rejected`` flag.

        The margin is the fraction of bytes the best language saves over the runner-up, from 0 to 1.
        A text is rejected if its margin is below ``min_margin``. Ties are broken alphabetically,
        and a single-language model is compared against a no-dictionary baseline. If a text is null
        or has no letters, or the model is empty, the text is labeled ``und``, scored 0 and
        rejected. Each row is classified independently using its full text.
        """
        predictions_df = pack_row_struct(
            docs, self._verdict(docs.sparkSession).alias("verdict")
        )
        lang = col("verdict.lang")
        margin = col("verdict.margin")
        return unpack_row_struct(
            predictions_df,
            lang_pred=coalesce(lang, lit(UNDETERMINED)),
            score=margin,
            rejected=lang.isNull() | (margin < min_margin),
        )

    def drop_rejected(
        self, docs: DataFrame, min_margin: float = MIN_MARGIN
    ) -> DataFrame:
        """Drop the rows that :meth:`identify` rejects."""
        return unpack_row_struct(
            self.identify(pack_row_struct(docs, "text"), min_margin).filter(
                ~col("rejected")
            )
        )

    def _verdict(self, spark: SparkSession) -> Column:
        dictionaries_bc = spark.sparkContext.broadcast(dict(self.dictionaries))

        @arrow_udf("struct<lang: string, margin: double>")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = _Compressors(dictionaries_bc.value)
            result_type = pa.struct({"lang": pa.string(), "margin": pa.float64()})
            for texts in batches:
                decoded = (
                    (text.as_py() or b"").decode(errors="replace") for text in texts
                )
                yield pa.array(
                    [compressors.verdict(text) for text in decoded], result_type
                )

        return predict_language(col("text").cast("binary"))


def _sample_per_language(docs: DataFrame, sample_size: int) -> DataFrame:
    hashed_df = docs.withColumn("hash", xxhash64("text"))
    min_hashes_df = hashed_df.groupBy("lang", pmod("hash", lit(sample_size))).agg(
        F.min("hash").alias("hash")
    )
    sample_keys_df = broadcast(min_hashes_df.select("lang", "hash"))
    return (
        hashed_df.join(sample_keys_df, ["lang", "hash"], "left_semi")
        .select("lang", "text")
        .distinct()
    )


def _get_top_words(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Return the top words by document frequency ``n``, up to ``max_bytes`` per language.

    Words are hashed into buckets with equal byte budgets, so no task has to sort a whole language.
    """
    distinct_words = array_distinct(
        regexp_extract_all(lower("text"), lit(DICTIONARY_WORD), 0)
    )
    words_df = docs.select("lang", explode(distinct_words).alias("word"))
    counts_df = words_df.groupBy("lang", "word").agg(count("*").alias("n"))
    num_buckets = max(max_bytes // STRIPE_BYTES, 1)
    word_hash = xxhash64("word")
    bucket_window = Window.partitionBy("lang", pmod(word_hash, lit(num_buckets)))
    cumulative_bytes = F.sum(octet_length("word") + 1).over(
        bucket_window.orderBy(desc("n"), word_hash)
    )
    return counts_df.withColumn("filled", cumulative_bytes).filter(
        col("filled") <= max_bytes // num_buckets
    )


class _Compressors:
    """One Zstandard compressor per language."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._languages = sorted(dictionaries)
        self._compressors = [
            _build_compressor(dictionaries[lang]) for lang in self._languages
        ]
        self._without_language = _build_compressor(PADDING)
        self._letter = regex.compile(LETTER)

    def verdict(self, text: str) -> tuple[str | None, float]:
        """Return the best language and margin, ignoring case, punctuation and duplicate words."""
        if not self._languages or not self._letter.search(text):
            return None, 0.0
        words = dict.fromkeys(
            text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
        )
        frames = [
            b" " + b" ".join(batch) + PADDING for batch in batched(words, FRAME_WORDS)
        ]

        def get_compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(map(len, map(compressor.compress, frames)))

        sizes = [get_compressed_size(compressor) for compressor in self._compressors]
        best_index = int(np.argmin(sizes))
        best_size = sizes.pop(best_index)
        runner_up_size = (
            min(sizes) if sizes else get_compressed_size(self._without_language)
        )
        return self._languages[best_index], max(1 - best_size / runner_up_size, 0.0)


def _build_compressor(content: bytes) -> "zstandard.ZstdCompressor":
    params = zstandard.ZstdCompressionParameters.from_level(
        LEVEL,
        source_size=TYPICAL_FRAME_BYTES,
        dict_size=max(len(content), DICTIONARY_BYTES),
        min_match=MIN_MATCH_BYTES,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
