from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from modelyard.llm.byte_bpe import ByteBpe
from modelyard.llm.pretokens import character_kinds, split_pretokens
from modelyard.operators.bounded import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    collect_sorted_by_id,
    documents,
    make_random_text,
    with_conflicting_columns,
)

EDGE_CASE_CHARS = "'''stremvld  \n\t\xa0\u2003\x1c\x00é語😀1½.S"
CHARACTER_CLASSES = character_kinds()


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.load("byte_bpe_50k.tiktoken")


@settings(database=None, deadline=None, max_examples=1000)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=14), min_size=1, max_size=4))
def test_pretokens_match_split_regex(texts):
    pretokens, offsets = split_pretokens(pa.array(texts), CHARACTER_CLASSES)
    actual = [
        [pretoken.decode() for pretoken in pretokens[start:end].to_pylist()]
        for start, end in itertools.pairwise(offsets)
    ]
    assert actual == [regex.findall(brute_force.SPLIT_PATTERN, text) for text in texts]


@pytest.mark.parametrize(
    ("pattern", "example"), [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", " ")]
)
def test_character_classes_match_tiktoken(pattern, example):
    all_chars = "".join(
        map(chr, [*range(0xD800), *range(0xE000, len(CHARACTER_CLASSES))])
    )
    single_bytes = {bytes([value]): value for value in range(256)}
    matcher = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={}
    )
    class_chars = "".join(
        map(chr, np.flatnonzero(CHARACTER_CLASSES == CHARACTER_CLASSES[ord(example)]))
    )
    assert class_chars.encode() == bytes(matcher.encode_ordinary(all_chars))


@pytest.mark.parametrize("shared_words", [0, 2**20])
def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, shared_words):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> isn't special",
        "=" * 777,
        " " * 99,
        make_random_text(1, 400).replace(" ", ""),
    ]
    texts += [make_random_text(seed, 200, "aab") for seed in range(5)] + [
        "".join(rng.choices(EDGE_CASE_CHARS, k=60)) for _ in range(200)
    ]
    docs = documents(spark, [*texts, "One", "One"], [*range(len(texts)), None, None])
    docs = with_conflicting_columns(docs, "token_ids")
    encoded_df = vocabulary.encode(docs, shared_words)
    rows = collect_sorted_by_id(
        encoded_df.withColumn("decoded", vocabulary.decode(F.col("token_ids")))
    )
    reference = brute_force.build_tokenizer(vocabulary.ranks)
    assert [row.token_ids for row in rows] == [
        reference.encode_ordinary(text or "") for text in [*texts, "One", "One"]
    ]
    assert all(row.decoded == (row.text or "").encode() for row in rows)
    assert_passthrough_columns_unchanged(rows)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_every_token_encodes_to_its_own_id(spark, name):
    vocabulary = ByteBpe.load(name)
    tokens_df = create_local_dataframe(
        spark, vocabulary.ranks.items(), "word binary, rank int"
    ).repartition(4)
    assert tokens_df.filter(
        vocabulary.encode_word(F.col("word")) != F.array("rank")
    ).isEmpty()


def test_empty_null_and_invalid_inputs(spark, vocabulary):
    assert not vocabulary.encode(documents(spark, [])).collect()
    assert (
        spark.range(1)
        .select(vocabulary.decode(F.lit(None).cast("array<int>")).alias("text"))
        .first()
        .text
        is None
    )
    with pytest.raises(Exception, match="unknown token id"):
        spark.range(1).select(
            vocabulary.decode(F.array(F.lit(50_256))).alias("text")
        ).collect()
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})
    with pytest.raises(ValueError, match="no merges"):
        ByteBpe({bytes([value]): value for value in range(256)} | {b"abc": 256})
