"""Tests for noisy-OR toxicity scoring. All insults and documents defined here are synthetic."""

import math
import random

import pyarrow as pa
import pytest

from cashloom.llm import queries
from cashloom.llm.sentences import split_sentences
from cashloom.llm.toxicity import Training, fit_toxicity, score_toxicity
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    create_test_df,
    make_document_rows,
    make_edge_case_documents,
    generate_random_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ("dolt", "NINCOMPOOP", "Tölpel")


@pytest.fixture(scope="module")
def planted() -> list[tuple[str, str | None]]:
    """Return (text, insult) pairs in which every fifth text contains one toxic sentence."""
    rng, texts = random.Random(6), []
    for doc_id in range(400):
        sentences = [
            f"{generate_random_text(rng, 6)}." for _ in range(rng.randrange(2, 20))
        ]
        insult = (
            None
            if doc_id % 5
            else f"{generate_random_text(rng, 3)}, “{rng.choice(INSULTS)}”!"
        )
        if insult:
            sentences[rng.randrange(len(sentences))] = insult
        texts.append((" ".join(sentences), insult))
    return texts


@pytest.fixture(scope="module")
def examples(spark, planted):
    labels = [
        (doc_id, int(insult is not None))
        for doc_id, (_, insult) in enumerate(planted[:300])
    ]
    return create_test_df(
        spark, make_document_rows([text for text, _ in planted])
    ), create_test_df(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


def test_split_sentences_returns_text_offsets_and_features():
    sentences = split_sentences(pa.array(["Élan v1.2. ... Two!\nélan", None, "", "x"]))
    assert sentences.text.to_pylist() == ["Élan v1.2. ", "Two!\n", "élan", "x"]
    assert (list(sentences.row), list(sentences.start)) == (
        [0, 0, 0, 3],
        [0, 15, 20, 0],
    )
    assert list(sentences.features[:2]) == list(
        sentences.features[sentences.owners == 2]
    )


def test_locates_held_out_insults_using_only_document_labels(examples, model, planted):
    for row in score_toxicity(examples[0].where("doc_id >= 300"), model).collect():
        text, insult = planted[row.doc_id]
        assert row.predicted == (insult is not None)
        expected = [(text.index(insult), insult)] if insult else []
        assert [(span.start, span.text) for span in row.offending] == expected


def test_document_score_is_noisy_or_of_all_sentences(spark, model):
    filler = "Nothing much. "
    texts = [filler, "You dolt.", filler * 20_000 + "You dolt."]
    clean_row, toxic_row, long_row = sorted(
        score_toxicity(
            create_test_df(spark, make_document_rows(texts)), model
        ).collect()
    )
    all_clean_probability = (1 - clean_row.score) ** 20_000 * (1 - toxic_row.score)
    assert math.isclose(1 - long_row.score, all_clean_probability, abs_tol=1e-9)
    assert [span.start for span in long_row.offending] == [20_000 * len(filler)]


def test_training_sample_is_bounded_and_deterministic(examples, model):
    docs_df, labels_df = examples
    assert list(fit_toxicity(docs_df.repartition(5), labels_df).weights) == list(
        model.weights
    )
    assert not len(
        fit_toxicity(docs_df, labels_df, Training(max_sample_bytes=100)).features
    )


def test_learns_repeated_insult_from_two_documents_and_ignores_footer(spark):
    rng = random.Random(8)
    clean_texts = [
        " ".join(f"{generate_random_text(rng, 6)}." for _ in range(20))
        for _ in range(30)
    ]
    toxic_texts = [
        " ".join(
            f"{generate_random_text(rng, 5)} dolt.\nThanks for reading.\n"
            for _ in range(4)
        )
        for _ in range(2)
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    model = fit_toxicity(
        create_test_df(spark, make_document_rows(toxic_texts + clean_texts)),
        create_test_df(spark, labels, LABEL_SCHEMA),
    )
    held_out_df = create_test_df(
        spark, make_document_rows(["What a dolt.", "Thanks for reading.\n" * 4])
    )
    assert [
        row.predicted for row in sorted(score_toxicity(held_out_df, model).collect())
    ] == [1, 0]


def test_handles_edge_case_documents_and_labels(spark, model):
    docs_df = create_test_df(spark, make_edge_case_documents())
    labels = [(1, 1), (1, 0), (2, None), (3, 1), (4, 0), (7, 0), (None, 1), (99, 1)]
    for label_rows in (labels, [(3, 1)], [(1, 1)], []):
        scores = score_toxicity(
            docs_df,
            fit_toxicity(docs_df, create_test_df(spark, label_rows, LABEL_SCHEMA)),
        ).collect()
        assert_same_rows(
            [row[:1] for row in scores], [row[:1] for row in make_edge_case_documents()]
        )
        assert all(0 <= row.score <= 1 for row in scores)
        assert all(
            row.score == 0
            for row in scores
            if row.doc_id in (3, 4, 5) or not label_rows
        )
    assert score_toxicity(create_test_df(spark, []), model).isEmpty()


def test_held_out_recall_and_precision_on_sample_data(spark, sample_books):
    folder = str(sample_books / "sf0.1")
    scores_df = queries.toxicity_scores(spark, folder).where("held_out")
    rows = scores_df.join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives > 0.85 * sum(row.toxic for row in rows)
    assert true_positives > 0.9 * sum(row.predicted for row in rows)
