"""Tests for feed line parsing and validation. All lines, including malformed ones, are synthetic."""

import json

import pytest
from pyspark.sql.functions import concat, length, lit, repeat

from postsieve.operators import envelopes

MALFORMED_LINES = [
    None,
    "",
    "null",
    "{bad",
    '{"0": {}}',
    '["s", "body", "ham"]',
    '[["s", "body", "ham"], ""]',
    '[["s", "body", "ham"]] trailing',
    '[["s", "body", "ham"]]]',
    '[["s", "body", "ham"]], []',
    "[['s', 'body', 'ham']]",
    '[["s", NaN, "ham"]]',
    '[["s", "body", "ham"]],[["end of the feed line"]]] junk',
    '[["s", "body", "ham"]],[[""]]] junk',
]


@pytest.fixture
def lines(spark):
    return lambda *values: spark.createDataFrame(
        list(enumerate(values)), "line_id long, value string"
    )


def test_malformed_line_yields_one_reject_and_no_records(lines):
    rejects = envelopes.rejected(envelopes.screen(lines(*MALFORMED_LINES))).collect()
    assert sorted(rejects) == [
        (i, -1, "malformed_line", raw) for i, raw in enumerate(MALFORMED_LINES)
    ]
    assert envelopes.decode(lines(*MALFORMED_LINES)).count() == 0


def test_invalid_records_do_not_affect_valid_records_on_same_line(lines):
    records = [
        [None, "", "ham"],
        None,
        ["s", None],
        ["s", None, "junk"],
        ["s", "body", 1],
        ["s", "body", None, "more"],
    ]
    validated_df = envelopes.screen(lines(json.dumps(records), "[]"))
    assert sorted(envelopes.filter_valid_messages(validated_df).collect()) == [
        (0, 0, None, "", "ham"),
        (0, 5, "s", "body", None),
    ]
    rejects = {
        r.pos: (r.reason, json.loads(r.raw))
        for r in envelopes.rejected(validated_df).collect()
    }
    assert rejects == {
        1: ("short_record", None),
        2: ("short_record", ["s", None]),
        3: ("null_body", ["s", None, "junk"]),
        4: ("unknown_class", ["s", "body", 1]),
    }


def test_non_string_fields_decode_as_json_strings(lines):
    decoded = envelopes.decode(lines('[[12, {"a":[true]}, false, 4], null]')).collect()
    assert sorted(decoded) == [
        (0, 0, 4, "12", '{"a":[true]}', "false"),
        (0, 1, 0, None, None, None),
    ]


def test_large_body_is_not_truncated(spark):
    line = concat(lit('[["s", "'), repeat(lit("x"), 21_000_000), lit('", "ham"], [1]]'))
    validated_df = envelopes.screen(spark.range(1).select(line.alias("value")))
    assert validated_df.select(length("text"), "raw").collect() == [
        (21_000_000, None),
        (None, "[1]"),
    ]


def test_decode_parses_each_line_once(lines, capsys):
    envelopes.decode(lines("[]")).filter("text IS NOT NULL").explain()
    assert capsys.readouterr().out.count("from_json") == 1
