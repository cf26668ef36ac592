import random
from collections import Counter
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest

from reelindex.llm.byte_gru import PAD, ByteGru
from reelindex.llm.language_id import CHUNK_BYTES, LanguageModel
from reelindex.llm.texts import Texts
from reelindex.llm.training import TrainingConfig
from tests.llm.corpora import make_corpus_df, make_edge_case_documents
from tests.support.tables import collect_rows

# Synthetic languages. The first two have identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {
    "up": ["abc", "def", "ghi"],
    "down": ["cba", "fed", "ihg"],
    "east": ["жа", "ло", "ми"],
}


def make_language_text(language: str, seed: int, words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    languages = ["up"] * 200 + ["down"] * 20 + ["east"] * 5
    rows = [
        (seed, make_language_text(language, seed), None, language)
        for seed, language in enumerate(languages)
    ]
    invalid_rows = [
        (900, make_language_text("up", 0), None, None),
        (901, None, None, "silent"),
        (902, "12 34", None, "digits"),
    ]
    config = TrainingConfig(max_documents=90, warm_up_steps=100, batch_size=32)
    return LanguageModel.train(make_corpus_df(spark, rows + invalid_rows), config)


def test_backpropagation_agrees_with_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru.random(3, 2, rng, np.float64)
    labels = np.array([0, 1])
    symbols = np.array([[1, 2, 3, 1, 2], [3, 3, 1, PAD, PAD]]).T

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(symbols)[:, labels, [0, 1]][symbols != PAD]
        ).mean()

    for weights, gradient in zip(
        network.weights(), network.gradients(symbols, labels), strict=True
    ):
        direction = rng.normal(size=weights.shape) * (gradient != 0)
        base_loss = compute_loss()
        weights += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def reference_probabilities(network: ByteGru, data: bytes) -> np.ndarray:
    """Return class probabilities averaged over all bytes, applying the GRU equations one byte at a time."""

    def iter_hidden_states(direction: int, chunk: bytes):
        state = np.zeros(network.recurrent.shape[2])
        for byte in chunk:
            input_proj, hidden_proj = (
                network.embedding[direction][:, byte].reshape(3, -1),
                network.recurrent[direction] @ state,
            )
            reset, update = (
                (1 + z / (1 + abs(z))) / 2
                for z in (input_proj + hidden_proj.reshape(3, -1))[:2]
            )
            candidate = input_proj[2] + reset * hidden_proj.reshape(3, -1)[2]
            state = (1 - update) * state + update * candidate / (1 + abs(candidate))
            yield state

    exp_logits = [
        np.exp(
            network.output[0] @ forward
            + network.output[1] @ backward
            + network.bias[:, 0]
        )
        for chunk in (
            data[start : start + CHUNK_BYTES]
            for start in range(0, len(data), CHUNK_BYTES)
        )
        for forward, backward in zip(
            iter_hidden_states(0, chunk),
            list(iter_hidden_states(1, chunk[::-1]))[::-1],
            strict=True,
        )
    ]
    return np.mean([scores / scores.sum() for scores in exp_logits], axis=0)


def test_probabilities_match_reference_gru(spark, model):
    texts = [
        "a",
        "b" * 64,
        "жа" * 33,
        f"{make_language_text('up', 1)} {make_language_text('down', 2)} {make_language_text('east', 3)}",
    ]
    for row in collect_rows(
        model.predict(make_corpus_df(spark, list(enumerate(texts))))
    ):
        expected = reference_probabilities(model.network, texts[row["doc_id"]].encode())
        assert row["probabilities"] == pytest.approx(expected, abs=1e-5)


def test_language_ties_are_broken_alphabetically(spark, model):
    uniform_model = LanguageModel(
        model.languages, model.network.with_weights(0 * model.network.flattened())
    )
    prediction = uniform_model.predict(make_corpus_df(spark, [(1, "abc")])).first()
    assert (prediction.lang_pred, prediction.score) == ("down", pytest.approx(1 / 3))


def test_max_documents_limits_rows_without_truncating_text(spark, monkeypatch):
    captured_examples = []
    monkeypatch.setattr(
        "reelindex.llm.language_id.fit",
        lambda _, examples, *args: captured_examples.extend(collect_rows(examples)),
    )
    rows = [
        (seed, make_language_text(language, seed, 2000), None, language)
        for seed, language in enumerate(["up", "east"] * 9)
    ]
    LanguageModel.train(make_corpus_df(spark, rows), TrainingConfig(max_documents=8))
    training_chunks = Counter(example["stretch"] for example in captured_examples)
    document_chunks = [
        Counter(map(bytes, batched(text.encode(), CHUNK_BYTES))) for _, text, *_ in rows
    ]
    sampled_documents = [
        chunks for chunks in document_chunks if chunks <= training_chunks
    ]
    assert (
        2 <= len(sampled_documents) <= 8
        and sum(sampled_documents, Counter()) == training_chunks
    )


def test_predicts_language_of_unseen_texts(spark, model):
    languages = list(SYLLABLES) * 30
    rows = [
        (seed, make_language_text(language, 1000 + seed, words=1 + seed))
        for seed, language in enumerate(languages)
    ]
    predictions = collect_rows(
        model.predict(make_corpus_df(spark, rows)).orderBy("doc_id")
    )
    assert model.languages == ("down", "east", "up")
    assert (
        np.mean(
            [
                row["lang_pred"] == language
                for row, language in zip(predictions, languages, strict=True)
            ]
        )
        > 0.97
    )


def test_pooling_covers_all_bytes_of_long_text(model):
    up_text = make_language_text("up", 1, 10_000)
    down_text = make_language_text("down", 2, 30_000)
    assert model.pooled(Texts.of(pa.array([f"{up_text} {down_text}"])))[
        0
    ] == pytest.approx([0.75, 0, 0.25], abs=0.03)


def test_passages_segment_mixed_text_by_language(spark, model):
    segments = [
        (
            "up",
            f"{make_language_text('up', 1)}\n\n{make_language_text('up', 2, 20_000)}",
        ),
        ("und", "12 34"),
        ("east", make_language_text("east", 3)),
        ("down", make_language_text("down", 4)),
    ]
    text = "\n".join(segment for _, segment in segments)
    passages = collect_rows(
        model.passages(
            make_corpus_df(spark, [(1, None), (2, text), (3, "\n")], 1)
        ).orderBy("start")
    )
    assert [
        (row["lang_pred"], text.encode()[row["start"] : row["stop"]].decode())
        for row in passages
    ] == segments


def test_single_line_passage_score_matches_document_score(spark, model):
    documents_df = make_corpus_df(
        spark,
        list(
            enumerate(
                [
                    make_language_text("up", 1, 20_000),
                    "12 34",
                    make_language_text("east", 2),
                    "cba",
                ]
            )
        ),
        1,
    )
    passages, predictions = (
        collect_rows(predict_fn(documents_df).orderBy("doc_id"))
        for predict_fn in (model.passages, model.predict)
    )
    assert [row["score"] for row in passages] == pytest.approx(
        [row["score"] for row in predictions], abs=1e-5
    )


def test_passages_handle_edge_cases_and_empty_input(spark, model):
    rows = make_edge_case_documents()
    first_passage_doc_ids = [
        row["doc_id"]
        for row in collect_rows(model.passages(make_corpus_df(spark, rows)))
        if row["start"] == 0
    ]
    assert Counter(first_passage_doc_ids) == Counter(
        doc_id for doc_id, text in rows if text
    )
    assert all(
        model.passages(make_corpus_df(spark, empty_input)).isEmpty()
        for empty_input in ([], [(1, None)])
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_documents(), (50, "12 + 34 😀"), (51, "ж")]
    predictions = collect_rows(model.predict(make_corpus_df(spark, rows)))
    assert len(predictions) == len(rows) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    undetermined = {
        row["doc_id"]: row["score"] for row in predictions if row["lang_pred"] == "und"
    }
    assert undetermined == {0: 0, 1: 0, 2: 0, 50: 0}


@pytest.mark.parametrize(("label", "answer"), [(None, ("und", 0)), ("up", ("up", 1))])
def test_training_with_fewer_than_two_languages(spark, label, answer):
    documents_df = make_corpus_df(spark, [(1, "abc", None, label)])
    assert (
        tuple(
            LanguageModel.train(documents_df)
            .predict(documents_df)
            .select("lang_pred", "score")
            .first()
        )
        == answer
    )


def test_save_and_load_preserve_predictions(model, out):
    model.save(out)
    loaded = LanguageModel.load(out)
    texts = Texts.of(pa.array([make_language_text("east", 0)]))
    assert loaded.languages == model.languages and np.array_equal(
        loaded.pooled(texts), model.pooled(texts)
    )
