import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tests.compare import assert_rows_equal
from tests.llm.samples import huge_prose, edge_case_rows, generate_text, read_table_rows
from wardline.llm import gru, queries
from wardline.llm.language_id import (
    LanguageModel,
    TrainingConfig,
    fit_language_model,
    identify_languages,
)

FAST_TRAINING_CONFIG = TrainingConfig(max_documents=10, steps=25)


def make_random_network():
    rng = np.random.default_rng(0)
    weights = gru.initial_weights(3, 2, rng)
    return rng, gru.Weights(
        *(param + rng.normal(0, 0.5, param.shape) for param in weights)
    )


def reference_forward_pass(weights, text):
    """Compute the network's mean-pooled probabilities with a naive byte-by-byte forward pass."""
    logits = np.zeros((len(text.encode()), len(weights.bias))) + weights.bias.T
    indexed_bytes = list(enumerate(text.encode()))
    for direction, sequence in enumerate([indexed_bytes, indexed_bytes[::-1]]):
        state = np.zeros(weights.recurrent.shape[2])
        for position, byte in sequence:
            input_proj = np.split(weights.inputs[direction] @ weights.symbols[byte], 3)
            hidden_proj = np.split(weights.recurrent[direction] @ state, 3)
            update, reset = (
                (1 + softsign(input_proj[gate] + hidden_proj[gate])) / 2
                for gate in (0, 1)
            )
            state = (1 - update) * state + update * softsign(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[position] += weights.output[direction] @ state
    return (np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)).sum(
        axis=0
    ) / max(len(indexed_bytes), 1)


def softsign(values):
    return values / (1 + abs(values))


@pytest.mark.parametrize("forgets", [True, False])
@pytest.mark.parametrize(
    ("segments_per_piece", "pieces_per_pass"), [(1, 1), (1, 100), (2, 3), (32, 1_024)]
)
def test_chunked_inference_matches_reference_forward_pass(
    forgets, segments_per_piece, pieces_per_pass
):
    _, weights = make_random_network()
    if not forgets:
        # A constant input drives the update gates close to zero, so the hidden state persists for thousands of bytes.
        weights.symbols[:, 0], weights.inputs[:, :3, 0] = 1, -500
    texts = [
        generate_text(250, 1),
        "",
        "é",
        "x" * 63,
        "y" * 64,
        "z" * 128,
        generate_text(90, 2).upper(),
    ]
    pooled = LanguageModel(("a", "b"), weights).probabilities(
        pa.array(texts), segments_per_piece, pieces_per_pass
    )
    assert pooled == pytest.approx(
        np.array([reference_forward_pass(weights, text) for text in texts]), abs=1e-7
    )


def test_gradients_match_finite_differences():
    rng, weights = make_random_network()
    segments = np.array([[1, 2, 3, 1, 0], [3, 3, 1, gru.PAD, gru.PAD]]).T
    labels = np.array([0, 1])
    state = rng.uniform(-1, 1, (2, 3, 2))

    def compute_loss(perturbed_weights):
        return -np.log(
            gru.predict_positions(perturbed_weights, segments, state)[
                :, labels, [0, 1]
            ][segments != gru.PAD]
        ).mean()

    for name, gradient in (
        gru.compute_gradients(weights, segments, labels, state)[0]._asdict().items()
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                weights._replace(**{name: getattr(weights, name) + sign * delta})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    _, weights = make_random_network()
    probs = gru.predict_positions(
        weights, np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    )
    assert len(set(probs[1, 0])) == 3
    padded_probs = gru.predict_positions(
        weights, np.array([[1, 2, 3, gru.PAD, gru.PAD]]).T
    )
    assert (
        np.allclose(padded_probs[:3, :, 0], probs[:, :, 0])
        and not padded_probs[3:].any()
    )


def make_bilingual_corpus(corpus, partitions):
    # Simulate two languages with lowercase and uppercase text.
    invalid_rows = [(400, None), (None, "no label")]
    rows = [
        (i, generate_text(40, i).upper() if i % 2 else generate_text(40, i))
        for i in range(400)
    ] + invalid_rows
    return corpus(rows, partitions).withColumn(
        "lang", expr("decode(doc_id % 2, 0, 'lower', 1, 'upper')")
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_language_model(make_bilingual_corpus(corpus, 3), FAST_TRAINING_CONFIG)


def test_fit_is_invariant_to_partitioning_and_duplicates(corpus, model):
    duplicated_df = make_bilingual_corpus(corpus, 1).union(
        make_bilingual_corpus(corpus, 1)
    )
    assert all(
        map(
            np.array_equal,
            fit_language_model(duplicated_df, FAST_TRAINING_CONFIG).weights,
            model.weights,
        )
    )


def test_pools_probabilities_over_all_bytes(model):
    pooled = model.probabilities(
        pa.array([f"{generate_text(3_000, 1)} {generate_text(9_000, 2).upper()}", ""])
    )
    assert pooled == pytest.approx(np.array([[0.25, 0.75], [0, 0]]), abs=0.03)


def test_classifies_multi_megabyte_text_without_truncation(corpus, model):
    text = huge_prose() + huge_prose()[:1_000_000].upper()
    lower_probs, upper_probs = (
        reference_forward_pass(model.weights, sample)
        for sample in (text[:5_000], text[-5_000:])
    )
    (row,) = identify_languages(corpus([(1, text)]), model).collect()
    assert row.probabilities["upper"] == pytest.approx(
        lower_probs[1] + (upper_probs - lower_probs)[1] * 1_000_000 / len(text),
        abs=0.002,
    )


def test_breaks_ties_by_language_sort_order(corpus, model):
    zero_output_weights = model.weights._replace(
        output=0 * model.weights.output, bias=0 * model.weights.bias
    )
    predictions_df = identify_languages(
        corpus([(1, "ANY TEXT")]), LanguageModel(model.languages, zero_output_weights)
    )
    assert_rows_equal(predictions_df.drop("probabilities"), [(1, "lower", 0.5)])


def test_edge_case_rows(corpus, model):
    rows = [row for row in edge_case_rows() if row[0] != -5] + [(1, "12 ?!")]
    predictions_df = identify_languages(corpus(rows), model).select(
        "doc_id", "lang_pred", F.round("score")
    )
    assert_rows_equal(
        predictions_df,
        [
            (i, "lower", 1.0) if len(text or "") > 9 else (i, "und", 0.0)
            for i, text in rows
        ],
    )


def test_empty_tables(corpus, model):
    assert identify_languages(corpus([]), model).count() == 0
    untrained_model = fit_language_model(corpus([]).withColumn("lang", lit("en")))
    assert_rows_equal(
        identify_languages(corpus([(1, "words")]), untrained_model),
        [(1, "und", 0.0, {})],
    )


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    languages = dict(read_table_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = queries.language_predictions(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(str(i).encode()) % 3 == 1 for i in languages
    }
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.95
    )
