"""Tests that the lookup tables the tokenizer sends to executors are built without large copies on the driver."""

from __future__ import annotations

import pickle
import tracemalloc

import pyarrow as pa

from modelyard.llm.lexicon import Lexicon
from modelyard.llm.pretokens import character_kinds


def test_lexicon_stays_compressed_until_lookup(spark):
    entries_df = spark.range(30_000).selectExpr(
        "binary(concat('word', id)) AS word", "array(int(id), 7) AS ids"
    )
    lexicon = Lexicon.of(entries_df)
    words = pa.array([b"word29999", b"absent"], pa.large_binary())
    assert len(pickle.dumps(lexicon._shared.value)) < entries_df.toArrow().nbytes * 0.6
    assert lexicon.look_up(words)["ids"].to_pylist() == [[29_999, 7], None]
    assert Lexicon.of(entries_df.limit(0)).look_up(words)["ids"].to_pylist() == [
        None,
        None,
    ]


def test_character_classification_has_low_peak_memory():
    tracemalloc.start()
    try:
        char_classes = character_kinds()
        assert tracemalloc.get_traced_memory()[1] < 8 * char_classes.nbytes
    finally:
        tracemalloc.stop()
