"""Byte-level BPE implemented with Spark higher-order functions over a literal merge table.

Words are counted across the corpus, and a bounded number of the most frequent are encoded once and broadcast.
The remaining words are encoded inline with the same expression. Documents and tokens are never shuffled.
"""

from __future__ import annotations

import base64
import itertools
import json
import os
import sys
import zlib
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.binding import bind
from modelyard.llm.arrays import to_list_array
from modelyard.llm.frames import materialize, map_texts, with_derived_columns
from modelyard.llm.lexicon import Lexicon, count_words, select_frequent_words
from modelyard.llm.pretokens import character_kinds, split_pretokens
from modelyard.llm.spans import concat_bytes
from modelyard.llm.texts import dictionary_encode

_BLOCK_BYTES = 2 * 2**20
# Characters at or above this code point take four bytes in UTF-8 and sort in code point order.
_CODE_POINT_OFFSET = 0x10000
_NO_MERGE = f"={chr(sys.maxunicode)}"


class ByteBpe:
    """A byte-level BPE tokenizer with a trained vocabulary. Each token's rank is also its ID.

    Every single byte must be a token, and every longer token must be reachable through lower-ranked merges,
    as in any vocabulary produced by BPE training.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self._buckets = _build_merge_table(ranks)

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> ByteBpe:
        """Load a local file with one base64 token and its rank per line. ``directory`` defaults to $TOKENIZER_DIR."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
        ) as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in filter(None, map(bytes.split, lines))
                }
            )

    def encode(self, docs: DataFrame, max_broadcast_words: int = 2**20) -> DataFrame:
        """Tokenize the full text into a ``token_ids`` column, without special tokens. Null text yields no tokens.

        Invalid UTF-8 is treated as U+FFFD. Encodings of at most ``max_broadcast_words`` short words are broadcast;
        this limit affects performance only.
        """
        char_kinds = character_kinds()
        text = F.make_valid_utf8("text")
        word_counts = count_words(
            docs.select(text.alias("text")),
            lambda texts: split_pretokens(texts, char_kinds)[0],
        )
        frequent_words = select_frequent_words(
            materialize(word_counts.filter("uses > 1"), "word-counts"),
            max_broadcast_words,
        )
        repartitioned = frequent_words.repartition(
            docs.sparkSession.sparkContext.defaultParallelism
        )
        encoded = repartitioned.select(
            "word", self.encode_word(F.col("word")).alias("ids")
        )
        lexicon = Lexicon.of(encoded)

        def assemble_token_ids(parts: Column) -> dict[str, Column]:
            fallback_ids = F.transform(parts["others"], self.encode_word)
            interleaved = F.zip_with(
                parts["known"],
                fallback_ids,
                lambda known, fallback: F.array(known, F.coalesce(fallback, F.array())),
            )
            return {"token_ids": F.flatten(F.flatten(interleaved))}

        schema = "known array<array<int>>, others array<binary>"
        parts = map_texts(
            text,
            lambda texts: _encode_known_words(texts, char_kinds, lexicon),
            schema,
            _BLOCK_BYTES,
        )
        return with_derived_columns(docs, parts, assemble_token_ids)

    def encode_word(self, word: Column) -> Column:
        """Encode a non-empty word as token IDs.

        Each step finds the adjacent pair with the lowest merge rank and merges all its occurrences from left to
        right. Each token is represented as one four-byte character, so a merge is a plain string ``replace``.
        """

        def apply_merges(merge_table: Column) -> Column:
            def merge_step(state: Column, _: Column) -> Column:
                tokens = state["tokens"]

                def look_up_merge(start: Column) -> Column:
                    pair = F.substring(tokens, start, 8)
                    bucket = merge_table[
                        F.crc32(pair).bitwiseAND(len(self._buckets) - 1)
                    ]
                    return F.call_function(
                        "substring_index",
                        bucket.cast("string"),
                        pair.cast("string"),
                        F.lit(-1),
                    )

                def merge_best_pair(candidates: Column) -> Column:
                    def merge_pair(best_merge: Column) -> Column:
                        pair = F.substring(
                            tokens, 4 * F.array_position(candidates, best_merge) - 3, 8
                        )
                        merged = F.replace(
                            tokens.cast("string"),
                            pair.cast("string"),
                            F.substring(best_merge, 2, 1),
                        )
                        done = best_merge.startswith(_NO_MERGE)
                        return _merge_state(
                            F.when(done, tokens).otherwise(merged.cast("binary")), done
                        )

                    return bind(F.array_min(candidates), merge_pair)

                starts = F.sequence(
                    F.lit(1), F.greatest(F.length(tokens) - 7, F.lit(1)), F.lit(4)
                )
                return F.when(state["done"], state).otherwise(
                    bind(F.transform(starts, look_up_merge), merge_best_pair)
                )

            byte_tokens = "".join(
                _rank_to_char(self.ranks[bytes([value])]) for value in range(256)
            )
            unmerged = F.translate(
                F.decode(word, "ISO-8859-1"),
                bytes(range(256)).decode("latin-1"),
                byte_tokens,
            )
            steps = F.array_repeat(F.lit(0), F.length(word) - 1)
            return F.aggregate(
                steps, _merge_state(unmerged.cast("binary"), F.lit(False)), merge_step
            )["tokens"].cast("string")

        merged = bind(_array_literal(self._buckets), apply_merges)
        return F.transform(
            F.split(merged, ""), lambda token: F.ascii(token) - _CODE_POINT_OFFSET
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode token IDs to bytes. Null input returns null, and an out-of-vocabulary ID raises an error."""
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        token_bytes = _array_literal(map(id_to_token.get, range(max(id_to_token) + 1)))
        unknown_id_error = F.raise_error("unknown token id")
        return concat_bytes(
            F.transform(
                token_ids,
                lambda token_id: F.coalesce(
                    F.get(token_bytes, token_id), unknown_id_error
                ),
            )
        )


def _build_merge_table(ranks: Mapping[bytes, int]) -> list[bytes]:
    """Build a hash table from token pairs to merged tokens, stored as buckets of ``;<pair>=<merged>`` entries.

    A lookup returns the text after the pair in its bucket, which sorts by merge rank. A missing pair returns the
    whole bucket, which starts with ``_NO_MERGE``. Native Spark maps are avoided because lookups are linear scans
    and their full contents appear in every logged query plan.
    """
    buckets = [_NO_MERGE] * 2 ** (len(ranks).bit_length() - 2)
    for token, rank in ranks.items():
        if len(token) > 1:
            pair = "".join(
                _rank_to_char(ranks[part]) for part in _find_merge_pair(token, ranks)
            )
            buckets[
                zlib.crc32(pair.encode()) % len(buckets)
            ] += f";{pair}={_rank_to_char(rank)}"
    return [bucket.encode() for bucket in buckets]


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Recover the pair of tokens that merges into ``token``, since rank files do not list merges."""
    parts = [token[i : i + 1] for i in range(len(token))]
    token_rank = ranks[token]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank)
            for left, right in itertools.pairwise(parts)
        ]
        if min(pair_ranks) >= token_rank:
            raise ValueError(f"no merges of lower rank lead to the token {token!r}")
        i = pair_ranks.index(min(pair_ranks))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _array_literal(values: Iterable[bytes | None]) -> Column:
    """Send a large array to the JVM as a single JSON string, which the optimizer constant-folds into a literal."""
    encoded = [
        None if value is None else base64.b64encode(value).decode() for value in values
    ]
    return F.from_json(F.lit(json.dumps(encoded)), "array<binary>")


def _rank_to_char(rank: int) -> str:
    return chr(_CODE_POINT_OFFSET + rank)


def _merge_state(tokens: Column, done: Column) -> Column:
    return F.struct(tokens.alias("tokens"), done.alias("done"))


def _encode_known_words(
    texts: pa.Array, char_kinds: np.ndarray, lexicon: Lexicon
) -> dict:
    """Return each text's out-of-lexicon words and the runs of token IDs before, between and after them."""
    words, offsets = split_pretokens(texts, char_kinds)
    codes, vocabulary = dictionary_encode(words)
    ids = lexicon.look_up(vocabulary)["ids"].take(codes)
    miss_indices = np.flatnonzero(ids.is_null())
    text_indices = np.searchsorted(offsets, miss_indices, "right") - 1
    known_runs = pa.ListArray.from_arrays(
        ids.offsets.take(np.sort(np.concatenate([offsets, miss_indices]))), ids.values
    )
    return {
        "known": to_list_array(
            known_runs,
            np.sort(np.concatenate([np.arange(len(texts)), text_indices])),
            len(texts),
        ),
        "others": to_list_array(words.take(miss_indices), text_indices, len(texts)),
    }
