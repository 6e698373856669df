"""Tests for toxicity classifier chains. The toxic words used here are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from snapmart.llm import queries
from snapmart.llm.chains import SparseRows, fit_chain
from snapmart.llm.toxicity import train_chain
from tests.llm.corpus import (
    to_multiset,
    make_docs,
    edge_case_rows,
    random_text,
    make_dataframe,
)

INSULTS = [f"grobnik{letter}" for letter in "abcdefgh"]
THREATS = [f"smashel{letter}" for letter in "abcdefgh"]
CATEGORIES = ["insult", "threat", "toxic"]


def create_labels_df(spark, rows):
    fields = [("doc_id", pa.int64()), *((name, pa.int32()) for name in CATEGORIES)]
    return make_dataframe(spark, pa.schema(fields), rows)


def make_toxic_corpus(doc_ids):
    docs, labels = [], []
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        words = random_text(doc_id, 40).split()
        has_insult = rng.random() < 0.15
        has_threat = rng.random() < 0.15
        words += rng.choices(INSULTS, k=3 * has_insult) + rng.choices(
            THREATS, k=3 * has_threat
        )
        docs.append((doc_id, " ".join(words).capitalize() + "!"))
        labels.append(
            (doc_id, int(has_insult), int(has_threat), int(has_insult or has_threat))
        )
    return docs, labels


@pytest.fixture(scope="module")
def chain(spark):
    docs, labels = make_toxic_corpus(range(600))
    labels += [
        labels[0],
        (None, 1, 1, 1),
        (904, None, 0, 0),
        (901, 0, 0, 0),
        (5000, 1, 1, 1),
    ]
    return train_chain(
        make_docs(spark, docs + edge_case_rows()),
        create_labels_df(spark, labels),
        CATEGORIES,
    )


def test_detects_every_category_in_held_out_documents(spark, chain):
    docs, labels = make_toxic_corpus(range(1000, 1300))
    predictions = to_multiset(
        chain.score(make_docs(spark, docs)), "doc_id", *CATEGORIES
    )
    assert (predictions & to_multiset(labels)).total() >= 297
    assert min(chain.f1_scores) > 0.97


def test_last_classifier_uses_earlier_predictions(chain):
    assert [len(classifier.context_weights) for classifier in chain.links] == [1, 2, 3]
    assert min(chain.links[-1].context_weights[1:]) > 1


def test_edge_cases_are_not_flagged_and_long_text_is_not_truncated(spark, chain):
    rows = [*edge_case_rows(), (1, " " * 500_000 + " ".join(INSULTS))]
    scored_df = chain.score(make_docs(spark, rows))
    assert to_multiset(scored_df, "doc_id", "toxic") == to_multiset(
        (doc_id, doc_id == 1) for doc_id, _ in rows
    )
    assert scored_df.filter("doc_id = 901").first().toxic_score == 0
    assert chain.score(make_docs(spark, [])).collect() == []


def test_overfitted_classifier_does_not_leak_labels_to_next_classifier():
    n_rows, rng = 400, np.random.default_rng(0)
    identity_features = SparseRows(
        np.arange(n_rows), np.arange(n_rows), np.ones(n_rows), (n_rows, n_rows)
    )
    labels = rng.random(n_rows) < 0.5
    feature_masks = np.stack((np.ones((5, n_rows), bool), np.zeros((5, n_rows), bool)))
    label_matrix = np.column_stack((labels, labels))
    folds = np.arange(n_rows) % 4
    classifiers, out_of_fold_scores = fit_chain(
        identity_features, label_matrix, folds, feature_masks
    )
    assert (
        (classifiers[0].predict(identity_features, np.ones((n_rows, 1))) > 0.5)
        == labels
    ).all()
    assert ((out_of_fold_scores > 0.5) == labels[:, None]).mean(axis=0).max() < 0.6


@pytest.mark.parametrize("labels", [[], [(1, 0, 0, 0), (2, 0, 0, 0)]])
def test_flags_nothing_without_positive_examples(spark, labels):
    docs_df = make_docs(spark, [(1, "some text"), (2, "some other")])
    scored_df = train_chain(docs_df, create_labels_df(spark, labels), CATEGORIES).score(
        docs_df
    )
    assert to_multiset(scored_df, *CATEGORIES) == {(False, False, False): 2}


def test_chain_generalizes_to_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    labels_df = labels_df.selectExpr("doc_id", "quality = 0 AS spam", "toxic")
    chain = train_chain(docs_df, labels_df.filter("doc_id % 4 > 0"), ["spam", "toxic"])
    held_out_df = labels_df.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    confusion_matrix = to_multiset(
        chain.score(docs_df).join(held_out_df, "doc_id"), "truth", "toxic"
    )
    assert confusion_matrix[True, True] >= 9 * max(
        confusion_matrix[True, False], confusion_matrix[False, True]
    )


def test_toxicity_query_scores_every_document(spark, regular):
    scored_rows = queries.toxicity_scores(spark, regular).collect()
    assert len({row.doc_id for row in scored_rows}) == len(scored_rows) == 1000
    assert all(0 <= row.toxic_score <= 1 for row in scored_rows)
    assert 50 < sum(row.toxic for row in scored_rows) < 200
