import itertools
import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from batchmine.llm import queries, queries_sql
from batchmine.llm.hmm import Hmm
from batchmine.llm.language_model import Training, score_texts, train_language_model
from tests.llm.samples import EDGE_CASE_DOCUMENTS, split_words
from tests.support import assert_same_rows, connect_duckdb


def test_forward_backward_matches_sum_over_all_paths():
    rng, n_states = np.random.default_rng(0), 3
    hmm = Hmm(
        rng.dirichlet([1] * n_states),
        rng.dirichlet([1] * n_states, n_states),
        rng.dirichlet([1] * 4, n_states).T,
    )
    sequences = [[2, 0, 3], [1], [3, 3, 0, 1, 2], [0, 1, 1]]
    expected = np.zeros((2 + n_states + 4, n_states))
    likelihoods = []
    for symbols in sequences:
        path_probabilities = {
            path: hmm.start[path[0]]
            * hmm.transition[path[:-1], path[1:]].prod()
            * hmm.emission[symbols, path].prod()
            for path in itertools.product(range(n_states), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            row_indices = [
                1,
                *(2 + state for state in path[:-1]),
                *(2 + n_states + symbol for symbol in symbols),
            ]
            np.add.at(expected, (row_indices, path * 2), probability / likelihoods[-1])
    expected[0, 0] = np.log(likelihoods).sum()

    flat_symbols = np.concatenate(sequences)
    lengths = np.array(list(map(len, sequences)))
    assert hmm.log_likelihoods(flat_symbols, lengths) == pytest.approx(
        np.log(likelihoods), rel=1e-12
    )
    assert hmm.expected_counts(flat_symbols, lengths) == pytest.approx(
        expected, rel=1e-4
    )


def test_training_learns_word_order_with_non_decreasing_likelihood(documents):
    rng = random.Random(0)
    slots = [["the", "a"], ["cat", "dog", "owl"], ["sleeps", "eats", "hides"]]
    sentences = [
        [rng.choice(slot) for _ in range(6) for slot in slots] for _ in range(300)
    ]
    docs = documents(
        [(doc_id, " ".join(words)) for doc_id, words in enumerate(sentences[1:])]
    )
    model = train_language_model(docs, Training(prior_tokens=1.0))
    assert all(
        current > previous - 1e-4
        for previous, current in itertools.pairwise(model.history)
    )
    held_out = documents(
        [(0, " ".join(sentences[0])), (1, " ".join(reversed(sentences[0])))]
    )
    original_row, reversed_row = sorted(score_texts(held_out, model).collect())
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert (
        original_row.score > original_row.base_score + 4
        and reversed_row.score < reversed_row.base_score
    )


def test_edge_case_scores_are_exact_when_most_words_need_vocabulary_join(
    odd_documents, as_if_huge
):
    model = train_language_model(
        odd_documents.where("doc_id != 6"),
        Training(states=3, own_symbols=5, common_words=50),
    )
    counts = dict(model.vocabulary.rows.collect())
    assert 0 < len(model.alphabet.words) <= 50 < len(counts)

    def compute_expected_scores(text):
        tokens = [word.encode().lower().decode() for word in split_words(text)] + [""]
        state_probs = model.hmm.start
        score = 0.0
        base_score = 0.0
        for token, symbol in zip(tokens, model.alphabet.look_up(pa.array(tokens))[0]):
            joint = (
                state_probs
                * model.hmm.emission[symbol]
                * (counts.get(token, 0) + 1)
                / model.masses[symbol]
            )
            state_probs = joint @ model.hmm.transition / joint.sum()
            score = score + math.log10(joint.sum())
            base_score += math.log10(
                (counts.get(token, 0) + 1) / (model.train_tokens + len(counts) + 1)
            )
        return len(tokens), sum(token in counts for token in tokens), base_score, score

    expected = [
        (doc_id, *compute_expected_scores(text))
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(score_texts(odd_documents, model).drop("perplexity"), expected)
    assert (
        model.masses.sum()
        == model.train_tokens + len(counts) + model.alphabet.unseen_counts().sum()
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_model_trained_on_empty_corpus_returns_finite_scores(documents, rows):
    model = train_language_model(documents(rows))
    assert score_texts(documents([]), model).collect() == []
    (scored,) = score_texts(documents([(1, "new words")]), model).collect()
    assert (scored.n_tokens, scored.n_known) == (
        3,
        len(rows),
    ) and -math.inf < scored.score < 0


def test_query_baseline_matches_unigram_sql_and_hmm_outperforms_it_on_holdout(
    spark, corpus_dir
):
    result = queries.language_model_scores(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in result
    )
    with connect_duckdb(corpus_dir) as connection:
        connection.register(
            "folds",
            pa.table(list(zip(*(row[:2] for row in result))), ["doc_id", "held_out"]),
        )
        assert_same_rows(
            [(row[0], *row[2:6]) for row in result],
            connection.sql(queries_sql.UNIGRAM_SCORES).fetchall(),
        )
    held_out = [row for row in result if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )
