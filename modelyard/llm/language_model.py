"""Score documents with a class-based log-bilinear language model over the full corpus vocabulary.

Tokens are grouped into word classes called units. A token's probability is P(unit | preceding units), from the
network, times P(token | unit), from counts with add-one smoothing. The most frequent words each have a dedicated
unit, other frequent words share units by two-byte prefix, and all remaining words belong to one rare unit, in
which out-of-vocabulary words count as a single outcome.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import to_list_array, offsets_to_row_indices, row_sums
from modelyard.llm.frames import (
    DOCUMENT,
    document_key,
    join_derived_columns,
    materialize,
    map_texts,
)
from modelyard.llm.lexicon import Lexicon, count_words, select_frequent_words
from modelyard.llm.log_bilinear import LogBilinear
from modelyard.llm.texts import (
    NOT_SPACE,
    Words,
    dictionary_encode,
    flat_bytes,
    from_flat_bytes,
)

_RARE_UNIT = 0
_BLOCK_BYTES = 2**20
_SCORE_PARTS_SCHEMA = "n_tokens long, units double, counts double, rare array<binary>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. The full token ``counts`` stay distributed; only the bounded ``lexicon`` is broadcast."""

    counts: DataFrame
    tokens: int
    types: int
    lexicon: Lexicon
    masses: np.ndarray
    network: LogBilinear
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add each text's log10 probability under this model (``score``) and an add-one unigram model (``base_score``).

        Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended; a null text has
        only that token. ``n_tokens`` counts all tokens, and ``n_known`` counts those seen in training.
        """
        lexicon = self.lexicon
        masses = self.masses
        network = self.network
        weights = self.weights

        def compute_score_parts(texts: pa.Array) -> dict:
            tokens = _Tokens(texts, lexicon)
            log_probs = (
                network.log_probabilities(weights, tokens.sequence(network))
                - np.log(masses)[tokens.units]
            )
            rare_indices = np.flatnonzero(tokens.units == _RARE_UNIT)
            return {
                "n_tokens": np.diff(tokens.offsets),
                "units": row_sums(log_probs, tokens.offsets) / np.log(10),
                "counts": row_sums(
                    np.log10(tokens.uses + 1)[tokens.codes], tokens.offsets
                ),
                "rare": to_list_array(
                    tokens.vocabulary.take(tokens.codes[rare_indices]),
                    offsets_to_row_indices(tokens.offsets)[rare_indices],
                    len(texts),
                ),
            }

        scored = docs.select(
            *document_key(),
            map_texts(
                F.col("text"), compute_score_parts, _SCORE_PARTS_SCHEMA, _BLOCK_BYTES
            ).alias("parts"),
        )
        scored = materialize(
            scored.select(*DOCUMENT, "parts.*").dropDuplicates(list(DOCUMENT)),
            "token-scores",
        )
        rare_stats = (
            scored.select(*DOCUMENT, F.explode("rare").alias("word"))
            .join(self.counts, "word")
            .groupBy(*DOCUMENT)
        )
        rare_stats = rare_stats.agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("uses") + 1)).alias("rare_counts"),
        )
        doc_stats = (
            scored.withColumn("rare", F.size("rare"))
            .join(rare_stats, list(DOCUMENT), "left")
            .fillna(0)
        )

        def derive_columns(stats: Column) -> dict[str, Column]:
            log_numerator = stats["counts"] + stats["rare_counts"]
            return {
                "n_tokens": stats["n_tokens"],
                "n_known": stats["n_tokens"] - stats["rare"] + stats["rare_known"],
                "base_score": log_numerator
                - stats["n_tokens"] * math.log10(self.tokens + self.types + 1),
                "score": log_numerator + stats["units"],
            }

        return join_derived_columns(docs, doc_stats, derive_columns)


def train_language_model(
    docs: DataFrame,
    own_units: int = 256,
    shared_units: int = 255,
    lexicon_words: int = 2**19,
    shard_tokens: int = 2**22,
) -> LanguageModel:
    """Count all tokens, train one network per shard of about ``shard_tokens`` tokens, and average the weights.

    Training uses every token. Documents are sharded by hash, so the result is independent of input partitioning.
    Duplicate rows are counted once per occurrence. With empty input, every token is unknown and has probability 1.
    """
    counts = materialize(
        count_words(docs, lambda texts: _tokenize(texts).strings()), "token-counts"
    )
    num_tokens, vocab_size = counts.agg(
        F.zeroifnull(F.sum("uses")), F.count("*")
    ).first()
    frequent_words = (
        select_frequent_words(counts, lexicon_words)
        .toArrow()
        .sort_by([("uses", "descending"), ("word", "ascending")])
    )
    units = _assign_units(frequent_words, own_units, shared_units)
    masses = np.bincount(units, frequent_words["uses"].to_numpy() + 1, 1).astype(float)
    masses[_RARE_UNIT] = num_tokens + vocab_size + 1 - masses.sum()
    lexicon = Lexicon(docs.sparkSession, frequent_words.append_column("unit", [units]))
    network = LogBilinear(len(masses))
    noise_probs = masses / masses.sum()

    def encode(texts: pa.Array) -> dict:
        tokens = _Tokens(texts, lexicon)
        sequence = tokens.sequence(network)
        offsets = tokens.offsets + network.context * np.arange(len(tokens.offsets))
        return {"units": from_flat_bytes(sequence, offsets * sequence.itemsize)}

    def fit_shard(shard: pa.Table) -> pa.Table:
        sequence = flat_bytes(shard.sort_by("draw")["units"])[0].view(np.uint16)
        return pa.table(
            {"size": [len(sequence)], "weights": [network.fit(sequence, noise_probs)]}
        )

    encoded = map_texts(F.col("text"), encode, "units binary", _BLOCK_BYTES)["units"]
    sequences = docs.select(
        F.xxhash64("doc_id", "text").alias("draw"), encoded.alias("units")
    )
    shards = sequences.groupBy(F.pmod("draw", F.lit(num_tokens // shard_tokens + 1)))
    shard_weights = shards.applyInArrow(
        fit_shard, "size long, weights array<float>"
    ).select("size", F.posexplode("weights"))
    mean_weights = (
        shard_weights.groupBy("pos")
        .agg((F.sum(F.col("col") * F.col("size")) / F.sum("size")).alias("mean"))
        .toArrow()
    )
    weights = network.initial_weights(noise_probs)
    weights[mean_weights["pos"].to_numpy()] = mean_weights["mean"].to_numpy()
    return LanguageModel(
        counts, num_tokens, vocab_size, lexicon, masses, network, weights
    )


def _assign_units(
    frequent_words: pa.Table, own_units: int, shared_units: int
) -> np.ndarray:
    """Return the unit of each word in ``frequent_words``, which must be sorted by descending frequency.

    Two-byte prefixes are assigned to the shared units round-robin, in descending order of total frequency.
    """
    num_dedicated = min(own_units, len(frequent_words))
    shared_words = frequent_words[own_units:]
    prefix_codes, _ = dictionary_encode(
        pc.binary_slice(shared_words["word"].combine_chunks(), 0, 2)
    )
    prefix_ranks = np.argsort(
        np.argsort(
            -np.bincount(prefix_codes, shared_words["uses"].to_numpy()), kind="stable"
        )
    )
    return 1 + np.concatenate(
        [
            np.arange(num_dedicated),
            num_dedicated + prefix_ranks[prefix_codes] % shared_units,
        ]
    )


def _tokenize(texts: pa.Array) -> Words:
    """Split each text into words and append an empty word as the end-of-text token."""
    words = Words.split(texts, NOT_SPACE)
    starts, ends = (
        np.insert(bounds, words.offsets[1:], words.origins[1:] - 1)
        for bounds in (words.starts, words.ends)
    )
    return replace(
        words,
        starts=starts,
        ends=ends,
        offsets=words.offsets + np.arange(len(words.offsets)),
    )


class _Tokens:
    """A block's tokens, dictionary-encoded as ``codes`` into ``vocabulary``.

    ``uses`` holds the training count of each vocabulary word, or 0 if the word is not in the lexicon.
    """

    def __init__(self, texts: pa.Array, lexicon: Lexicon) -> None:
        words = _tokenize(texts)
        self.offsets = words.offsets
        self.codes, self.vocabulary = dictionary_encode(words.strings())
        entries = lexicon.look_up(self.vocabulary)
        self.uses = entries["uses"].fill_null(0).to_numpy()
        self.units = (
            entries["unit"]
            .fill_null(_RARE_UNIT)
            .to_numpy()
            .astype(np.uint16)[self.codes]
        )

    def sequence(self, network: LogBilinear) -> np.ndarray:
        return np.insert(
            self.units, np.repeat(self.offsets[:-1], network.context), network.units
        )
