"""Test the byte-level CNN's gradients and held-out accuracy on two synthetic languages."""

import numpy as np
import pytest

from quaylog.llm import byte_cnn, queries
from quaylog.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    sample_windows,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_passed_through,
    make_documents,
    make_prose,
    with_clashing_columns,
)
from tests.support import create_dataframe, collect_as_dicts, rows


def make_foreign_prose(seed: int, num_words: int) -> str:
    return make_prose(seed, num_words).translate(str.maketrans("aeiost", "äéyøzq"))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    data = rng.integers(97, 123, 1000).astype(np.uint8)
    trained = byte_cnn.train(
        data, np.array([0, 500, 1000]), [0, 1], filters_per_width=2, steps=2
    )
    network = byte_cnn.Network(*(weights.astype(np.float64) for weights in trained))
    windows = rng.integers(97, 123, (byte_cnn.WINDOW_BYTES, 4))
    labels = np.array([0, 1, 1, 0])
    loss, gradients = network.gradients(windows, labels)
    for weights, gradient in zip(network, gradients):
        max_index = np.abs(gradient).argmax()
        weights.flat[max_index] += 1e-6
        numerical_grad = (network.gradients(windows, labels)[0] - loss) / 1e-6
        weights.flat[max_index] -= 1e-6
        assert (
            numerical_grad == pytest.approx(gradient.flat[max_index], rel=1e-3)
            and numerical_grad
        )
    widths = (network.filters.reshape(5, -1, 6) != 0).any(axis=1).sum(axis=0)
    assert widths.tolist() == [2, 2, 3, 3, 5, 5]


def test_predictions_use_full_text_and_texts_without_letters_are_undetermined(spark):
    examples = [{"text": make_prose(seed), "lang": "aa"} for seed in range(20)] * 2
    examples += [
        {"text": make_foreign_prose(seed, 400), "lang": "bb"} for seed in range(20)
    ]
    examples += [
        {"text": None, "lang": "cc"},
        {"text": "12", "lang": "cc"},
        {"text": make_prose(1)},
    ]
    model = fit_language_model(
        with_clashing_columns(create_dataframe(spark, DOCUMENTS_SCHEMA, *examples)),
        steps=150,
    )
    assert model.languages == ("aa", "bb")

    mixed_text = f"{make_prose(50, 30_000)} {make_foreign_prose(51, 70_000)}"
    texts = [
        make_prose(60, 5).upper(),
        make_foreign_prose(61, 5),
        mixed_text,
        None,
        "",
        "12 -- 🚢",
    ] * 2
    docs_df = with_clashing_columns(
        make_documents(spark, texts, [None] * 12), "lang_pred", "score"
    )
    actual = collect_as_dicts(identify_languages(docs_df, model))
    assert [row["lang_pred"] for row in actual] == [
        "aa",
        "bb",
        "bb",
        "und",
        "und",
        "und",
    ] * 2
    assert [row["score"] for row in actual] == pytest.approx(
        [1, 1, 0.73, 0, 0, 0] * 2, abs=0.05
    )
    assert_passed_through(actual, "lang_pred", "score")
    assert rows(identify_languages(make_documents(spark, []), model)) == []


def test_predictions_match_naive_forward_pass_and_break_ties_by_name(spark):
    text = f"{make_prose(1, 40)} {make_foreign_prose(2, 30)}"
    data = np.frombuffer(text.encode(), np.uint8)
    network = byte_cnn.train(data, np.array([0, 200, len(data)]), [0, 1], 2, steps=20)
    padded = b" " + text.encode() + b" " * 128
    probs = np.zeros(2)
    for start in range(0, len(data) + 1, 124):
        ngrams = (
            list(padded[offset : offset + 5]) for offset in range(start, start + 124)
        )
        pooled = np.max(
            [network.embedding[ngram].ravel() @ network.filters for ngram in ngrams], 0
        )
        exp_logits = np.exp(
            (pooled + network.filter_bias).clip(0) @ network.output
            + network.output_bias
        )
        probs += (
            exp_logits
            / exp_logits.sum()
            * min(124, len(data) + 1 - start)
            / (len(data) + 1)
        )
    uniform_network = network._replace(
        output=0 * network.output, output_bias=0 * network.output_bias
    )
    for weights, expected in [(network, probs), (uniform_network, np.full(2, 0.5))]:
        (row,) = collect_as_dicts(
            identify_languages(
                make_documents(spark, [text]), LanguageModel("ab", weights)
            )
        )
        assert row["lang_pred"] == "ab"[expected.argmax()]
        assert row["score"] == pytest.approx(expected.max(), abs=1e-5)


def test_training_windows_are_sampled_across_full_text(spark):
    text = "".join(f"w{i:0127}" for i in range(1000))
    samples = rows(
        sample_windows(
            create_dataframe(spark, DOCUMENTS_SCHEMA, {"text": text, "lang": "aa"}),
            10,
            200,
        )
    )
    assert len(samples) == 200 and {
        int(window[1:]) // 100 for _, window, _ in samples
    } == {*range(10)}


def test_predicts_undetermined_without_training_labels(spark):
    result_df = identify_languages(
        make_documents(spark, ["text"]), fit_language_model(make_documents(spark, []))
    )
    assert rows(result_df.select("lang_pred", "score")) == [("und", 0.0)]
