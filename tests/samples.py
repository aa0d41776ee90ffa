"""Small sample tables for tests. All mail and malformed JSON here is synthetic."""

import json
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 4, 9, tzinfo=UTC)
STOP_WORDS = ["the", "a", "And", "don't"]
HAM_WORDS = ["meeting", "notes", "lunch", "report", "draft", "agenda"]
SPAM_WORDS = ["cash", "prize", "winner", "free", "offer", "pills"]
KNOWN_WORDS = [*HAM_WORDS, *SPAM_WORDS, "", ".", "café", "the"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "The THE the,",
    "the a and",
    " Leading  and trailing \n",
    "cash\r\nprize\x0bfree\x0coffer",
    "no break wide　space",
    "CAFÉ Привет 桜 🎁 ￮",
    "meeting  the",
    "unheard unheard-of",
    "x" * 6000,
    "cash lunch . " * 3000,
    "exactly twenty chars",
]
EDGE_CASE_CLASSES = [None, "Spam", "ham ", "junk", ""]
EDGE_CASE_LINES = [
    None,
    "",
    "null",
    "[]",
    "[null]",
    "[[]]",
    "plain text",
    '{"0": ["s", "cash", "spam"]}',
    '["s", "cash", "spam"]',
    '[["s", "cash", "spam"], 7]',
    '[["s", "cash", "spam"], ["s", "cut o',
    '[["s", "cash", "spam"]] and more',
    '[["s", "cash", "spam"]],[["s", "lunch", "ham"]]',
    "[['s', 'cash', 'spam']]",
    '[["s", "short"], null, ["s", null, "ham"], ["s", "free", "Spam"], ["s", "draft", 1]]',
    ' [ [ null , "caf\\u00e9\\nlunch" , "ham" , "extra" ] , [ "s" , "free" , null ] ] ',
    '[[1, 25, "spam"], [true, ["cash"], "ham"], ["s", {"a":1}, "ham"]]',
]

_FLOATS = pa.list_(pa.float32())
_DOUBLES = pa.list_(pa.float64())
_LINE_FIELDS = {
    "line_id": pa.int64(),
    "received_at": pa.timestamp("us", "UTC"),
    "value": pa.string(),
}
_SAVE_FIELDS = {"save_id": pa.int64(), "dim": pa.int32(), "committed": pa.bool_()}
_CENTRE_TYPE = pa.struct({"n": pa.int64(), "x1": pa.float64(), "x2": pa.float64()})
SCHEMAS = {
    "mail": {
        "mail_id": pa.int64(),
        "batch_no": pa.int32(),
        **dict.fromkeys(["subject", "text", "class"], pa.string()),
    },
    "train_lines": _LINE_FIELDS,
    "test_lines": _LINE_FIELDS,
    "feature_rows": {
        "row_id": pa.int64(),
        "batch_no": pa.int32(),
        "envelope_id": pa.int64(),
        "feature": _FLOATS,
        "label": pa.float64(),
    },
    "stop_words": {"word": pa.string()},
    "word_vectors": {
        "word": pa.string(),
        **{f"vector_{dim}": _FLOATS for dim in (32, 64, 128)},
    },
    "linear_models": {
        **_SAVE_FIELDS,
        "algo": pa.string(),
        "rows_seen": pa.int64(),
        "weights": _DOUBLES,
        "intercept": pa.float64(),
    },
    "cluster_models": {
        **_SAVE_FIELDS,
        "axis_1": _DOUBLES,
        "axis_2": _DOUBLES,
        "centres": pa.list_(_CENTRE_TYPE),
    },
}


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write one Parquet file with the schema of ``table``."""
    schema = pa.schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as a directory of two Parquet part files."""
    for name, rows in tables.items():
        for part in range(2):
            write_rows(
                output_dir / f"{name}.parquet" / f"{part}.parquet", name, rows[part::2]
            )
    return str(output_dir)


def make_message(rng: np.random.Generator) -> tuple[str, str]:
    """Generate a (body, class) pair, drawing most words from that class's vocabulary."""
    is_spam = rng.random() < 0.5
    class_words, other_words = (
        (SPAM_WORDS, HAM_WORDS) if is_spam else (HAM_WORDS, SPAM_WORDS)
    )
    words = rng.choice(
        class_words * 6 + other_words + ["the", ".", "rare"], rng.integers(3, 20)
    )
    return " ".join(words), "spam" if is_spam else "ham"


def make_line(line_id: int, offset_seconds: float, *records: tuple) -> tuple:
    """Build a feed line from (body, class) records."""
    value = json.dumps([["subject", *record] for record in records])
    return line_id, START + timedelta(seconds=offset_seconds), value


def feed(seed: int) -> list[tuple]:
    """Generate a few seconds of out-of-order lines with duplicates, one repeated many times."""
    rng = np.random.default_rng(seed)
    lines = [
        make_line(
            i,
            rng.choice([0, 1, 7]) + rng.random(),
            *(make_message(rng) for _ in range(4)),
        )
        for i in range(40)
    ]
    lines += [
        make_line(100 + i, 1.5, (text, "ham"), (text, "spam"))
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    lines += [(200 + i, START, value) for i, value in enumerate(EDGE_CASE_LINES)]
    lines += [
        make_line(300, 3.999999, ("cash", "spam")),
        (301, START + timedelta(seconds=5), "{bad"),
    ]
    lines += lines[::9] + [lines[3]] * 40
    return [lines[i] for i in rng.permutation(len(lines))]


def mail(seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    messages = [make_message(rng) for _ in range(150)]
    messages += product(EDGE_CASE_TEXTS, ["ham", "spam"])
    messages += product(["free lunch"], EDGE_CASE_CLASSES)
    subjects = ["bulk", "bulk", "bulk", None, "", "Bulk", "re : notes"]
    rows = [
        (3 * i - 20, int(rng.choice([1, 2, 5])), subjects[i % len(subjects)], *message)
        for i, message in enumerate(messages)
    ]
    return [
        *rows,
        (9001, 9, "only stop words", "the a", "ham"),
        (9002, 10, "no body", None, "ham"),
    ]


def feature_rows(seed: int) -> list[tuple]:
    """Generate three skewed batches (a third of rows in one envelope) and a single-row batch."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 2, 240).astype(float)
    examples = [
        ((rng.normal(size=32) + label - 0.5).tolist(), label) for label in labels
    ]
    valid_vector = examples[0][0]
    invalid_vectors = [None, [], [1.0, 2.0], valid_vector * 2]
    invalid_vectors += [
        [x, *valid_vector[1:]]
        for x in (None, float("nan"), float("inf"), float("-inf"))
    ]
    examples += [(vector, 1.0) for vector in invalid_vectors]
    examples += [(valid_vector, label) for label in (None, 2.0, float("nan"), 0.0, 1.0)]
    examples += [([0.0] * 32, 0.0), ([0.0] * 32, 1.0)]
    rows = [
        (
            int(row_id),
            int(rng.choice([1, 2, 6])),
            max(0, int(rng.integers(-2, 7))),
            *example,
        )
        for row_id, example in zip(
            rng.permutation(len(examples)), examples, strict=True
        )
    ]
    return [*rows, (1000, 4, 0, valid_vector, 1.0)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(0)

    def random_vector(size: int) -> list[float]:
        return (rng.normal(size=size) / 4).tolist()

    linear_models, cluster_models = [], []
    for committed, dim in product([True, True, False], [32, 64, 128]):
        for algo in ["svm", "perceptron", "passive_aggressive"]:
            weights = random_vector(dim if committed else 5)
            linear_models.append(
                (
                    len(linear_models),
                    dim,
                    committed,
                    algo,
                    100 + len(linear_models),
                    weights,
                    *random_vector(1),
                )
            )
        centres = [
            dict(zip(["n", "x1", "x2"], [n, *random_vector(2)], strict=True))
            for n in (30, 50)
        ]
        axes = random_vector(dim), random_vector(dim)
        cluster_models.append(
            (
                len(cluster_models),
                dim,
                committed,
                *axes,
                centres if committed else centres[:1],
            )
        )
    return {
        "mail": mail(1),
        "train_lines": feed(2),
        "test_lines": feed(3),
        "feature_rows": feature_rows(4),
        "stop_words": [(word,) for word in STOP_WORDS],
        "word_vectors": [
            (word, random_vector(32), random_vector(64), random_vector(128))
            for word in KNOWN_WORDS
        ],
        "linear_models": linear_models,
        "cluster_models": cluster_models,
    }
