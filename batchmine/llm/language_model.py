"""Scores documents with a hidden Markov language model trained on the corpus itself.

A state emits a symbol, and the symbol emits one of its words in proportion to the word's count plus
one. The first level is a small dense model sent to every task. The second is the full vocabulary
table, which stays distributed: tasks hold only the common words, and rare words are looked up by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
    xxhash64,
)

from batchmine.llm.alphabet import (
    END,
    MAX_OWN_SYMBOLS,
    SYMBOL_TYPE,
    Alphabet,
    split_lowercase_words,
)
from batchmine.llm.batches import (
    Columns,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    group_into_lists,
    map_slices,
    map_partitions,
)
from batchmine.llm.corpus import text_or_empty
from batchmine.llm.hmm import LIKELIHOOD_ROW, Hmm
from batchmine.plans.lineage import MeasuredFrame, snapshot
from batchmine.plans.lookups import lookup

_COMMON_WORD_BYTES = 64
_COUNT_LEVELS_PER_DOUBLING = 8
_MIN_COUNT_OF_OWN_SYMBOL = 5
_WARM_UP_DOCUMENTS = 600
_WARM_UP_DOCUMENT_TOKENS = 512
_WARM_UP_PERSISTENCES = (0.9, 0.0)
_WARM_UP_STEPS = 20


@dataclass(frozen=True)
class Training:
    """Hyperparameters for the language model and its training.

    At most ``own_symbols`` words get dedicated emission probabilities, and at most ``common_words``
    are sent to the tasks. ``prior_tokens`` pseudocounts smooth each state towards the corpus
    distribution. Training stops once an iteration improves the natural log-likelihood per token
    by less than ``tolerance``.
    """

    states: int = 8
    own_symbols: int = 1 << 14
    common_words: int = 1 << 18
    prior_tokens: float = 2000.0
    tolerance: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``vocabulary`` has ``(word, count)`` for every training token, ``masses`` holds each symbol's total of
    add-one smoothed word counts, and ``history`` holds the log-likelihood per symbol before each iteration.
    """

    hmm: Hmm
    alphabet: Alphabet
    masses: np.ndarray
    vocabulary: MeasuredFrame
    history: list[float]

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return self.vocabulary.metrics["tokens"] or 0


def train_language_model(
    docs: DataFrame, config: Training = Training()
) -> LanguageModel:
    """Count all tokens, then run Baum-Welch over the full corpus until the likelihood converges.

    Expected counts are summed within each task and then aggregated across tasks. Only initialization
    uses a sample. Every row counts, including duplicates; a null or empty text is a single end
    token. An empty input yields a uniform distribution over symbols.
    """
    if (
        config.states < 1
        or config.tolerance <= 0
        or not 0 <= config.own_symbols <= MAX_OWN_SYMBOLS
    ):
        raise ValueError(
            f"Training needs a state, a positive tolerance and at most {MAX_OWN_SYMBOLS} own symbols"
        )
    texts = docs.select(text_or_empty())
    word_counts = (
        map_slices(texts, _count_tokens, "word string, count bigint")
        .groupBy("word")
        .sum("count")
    )
    vocabulary = snapshot(
        word_counts.toDF("word", "count"),
        tokens=F.sum("count"),
        texts=F.sum(when(col("word") == END, col("count"))),
    )
    alphabet = _build_alphabet(vocabulary.rows, config)
    masses = _compute_symbol_masses(vocabulary.rows, alphabet)
    prior = config.prior_tokens * masses / masses.sum()
    if not vocabulary.count:
        uniform_hmm = Hmm(np.ones(1), np.ones((1, 1)), masses[:, None] / masses.sum())
        return LanguageModel(uniform_hmm, alphabet, masses, vocabulary, [])

    sequences = _encode_sequences(texts, alphabet)
    hmm = _warm_up(sequences, prior, config)
    history = []
    while len(history) < 2 or history[-1] - history[-2] >= config.tolerance:
        counts = _aggregate_expected_counts(sequences, hmm)
        history.append(float(counts[LIKELIHOOD_ROW, 0]) / vocabulary.metrics["tokens"])
        hmm = Hmm.from_counts(counts, prior)
    return LanguageModel(hmm, alphabet, masses, vocabulary, history)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the model's exact log10 probability of the full text and its end token, and
    ``base_score`` is the same under an add-one smoothed unigram model. ``n_known`` counts the tokens seen
    in training. A null or empty text is scored as a single end token; rows are scored regardless of id.
    """
    alphabet = model.alphabet
    end_count = model.vocabulary.metrics["texts"] or 0
    # After dividing by the symbol masses, each token's probability only lacks the factor (count + 1).
    scaled_hmm = Hmm(
        model.hmm.start,
        model.hmm.transition,
        model.hmm.emission / model.masses[:, None],
    )

    def score_common_words(part: pa.RecordBatch) -> Columns:
        encoded = alphabet.encode(part["text"])
        is_rare = (encoded.counts == 0)[encoded.codes]
        rare_row_indices = encoded.owners[is_rare]
        log_counts = np.log10(encoded.counts + 1)[encoded.codes]
        return {
            "n_tokens": encoded.lengths,
            "n_known": encoded.lengths
            - np.bincount(rare_row_indices, minlength=len(part))
            - (not end_count),
            "log_counts": np.bincount(encoded.owners, log_counts, len(part))
            + math.log10(end_count + 1),
            "log_paths": scaled_hmm.log_likelihoods(encoded.symbols, encoded.lengths)
            / math.log(10),
            "rare": group_into_lists(
                encoded.vocabulary.take(encoded.codes[is_rare]),
                rare_row_indices,
                len(part),
            ),
        }

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_paths double, rare array<string>"
    scored = map_slices(
        docs.select("doc_id", text_or_empty()), score_common_words, schema
    )
    partial_scores = snapshot(
        scored.withColumn("row", monotonically_increasing_id())
    ).rows
    rare_word_counts = lookup(
        partial_scores.select("row", explode("rare").alias("word")),
        model.vocabulary,
        ["word"],
    )
    rare_scores = rare_word_counts.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
    )

    log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
    log_mass = math.log10(model.train_tokens + model.vocabulary.count + 1)
    score = log_counts + col("log_paths")
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * log_mass).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _count_tokens(part: pa.RecordBatch) -> Columns:
    _, codes, words = split_lowercase_words(part["text"])
    counts = np.append(np.bincount(codes, minlength=len(words)), len(part))
    return {
        "word": pa.concat_arrays([words, pa.array([END], words.type)]),
        "count": counts,
    }


def _build_alphabet(vocabulary: DataFrame, config: Training) -> Alphabet:
    """Collect the most frequent words, taking as many whole frequency buckets as fit within ``common_words``."""
    words = vocabulary.where(octet_length("word").between(1, _COMMON_WORD_BYTES))
    frequency_bucket = floor(log2("count") * _COUNT_LEVELS_PER_DOUBLING)
    min_bucket = math.inf
    remaining = config.common_words
    for bucket, size in sorted(
        words.groupBy(frequency_bucket).agg(count("*")).collect(), reverse=True
    ):
        remaining -= size
        min_bucket = bucket if remaining >= 0 else min_bucket
    common_words = (
        words.where(frequency_bucket >= min_bucket)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    counts = common_words["count"].to_numpy()
    own_symbols = min(
        config.own_symbols, int((counts >= _MIN_COUNT_OF_OWN_SYMBOL).sum())
    )
    return Alphabet(common_words["word"].combine_chunks(), counts, own_symbols)


def _compute_symbol_masses(vocabulary: DataFrame, alphabet: Alphabet) -> np.ndarray:
    def look_up_symbols(part: pa.RecordBatch) -> Columns:
        return {"symbol": alphabet.look_up(part["word"])[0].astype(np.int32)}

    symbol_counts = map_slices(
        vocabulary, look_up_symbols, "symbol int, count bigint", bulk="word"
    )
    masses = alphabet.unseen_counts()
    for symbol, mass in (
        symbol_counts.groupBy("symbol").agg(F.sum(col("count") + 1)).collect()
    ):
        masses[symbol] += mass
    return np.maximum(masses, 1)


def _encode_sequences(texts: DataFrame, alphabet: Alphabet) -> DataFrame:
    """Snapshot the texts as symbols, two bytes per token. Sorting by length lets batched texts share time steps."""

    def encode(part: pa.RecordBatch) -> Columns:
        encoded = alphabet.encode(part["text"])
        return {
            "symbols": to_binary_array(
                encoded.symbols, lengths_to_offsets(encoded.lengths)
            )
        }

    return snapshot(
        map_slices(texts, encode, "symbols binary").sortWithinPartitions(
            length("symbols")
        )
    ).rows


def _batch_expected_counts(sequences: pa.Array, hmm: Hmm) -> np.ndarray:
    data, bounds = flatten_bytes(sequences)
    return hmm.expected_counts(
        data.view(SYMBOL_TYPE), np.diff(bounds) // SYMBOL_TYPE.itemsize
    )


def _warm_up(sequences: DataFrame, prior: np.ndarray, config: Training) -> Hmm:
    """Pretrain on a sample of short texts, since separating the states would take many full corpus passes.

    High-persistence states learn languages and topics, while low-persistence states learn word classes.
    Both initializations are tried, and the model with the higher likelihood is returned.
    """
    short_sequences = sequences.where(
        length("symbols") <= _WARM_UP_DOCUMENT_TOKENS * SYMBOL_TYPE.itemsize
    )
    sample = (
        short_sequences.orderBy(xxhash64("symbols")).limit(_WARM_UP_DOCUMENTS).collect()
    )
    texts = pa.array([row["symbols"] for row in sample], pa.binary())
    candidates = [
        Hmm.random(prior, config.states, persistence, config.seed)
        for persistence in _WARM_UP_PERSISTENCES
    ]
    if not sample:
        return candidates[0]
    for _ in range(_WARM_UP_STEPS):
        candidates = [
            Hmm.from_counts(_batch_expected_counts(texts, hmm), prior)
            for hmm in candidates
        ]
    return max(
        candidates,
        key=lambda hmm: _batch_expected_counts(texts, hmm)[LIKELIHOOD_ROW, 0],
    )


def _aggregate_expected_counts(sequences: DataFrame, hmm: Hmm) -> np.ndarray:
    state_columns = [f"state_{state}" for state in range(len(hmm.start))]

    def sum_partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = sum(_batch_expected_counts(batch["symbols"], hmm) for batch in batches)
        if np.ndim(counts):
            yield {
                "row": np.arange(len(counts), dtype=np.int32),
                **dict(zip(state_columns, counts.T)),
            }

    schema = ", ".join(["row int", *(f"{state} double" for state in state_columns)])
    totals = (
        map_partitions(sequences, sum_partition_counts, schema, bulk="symbols")
        .groupBy("row")
        .sum(*state_columns)
        .toArrow()
        .sort_by("row")
    )
    return np.column_stack([column.to_numpy() for column in totals.columns[1:]])
