"""Toxicity scoring with a classifier chain trained on labelled documents.

Spark draws a bounded sample of the labelled documents, counts their terms by category and fold,
and selects the most predictive ones. Only the sample's frequencies of those terms are collected,
for :mod:`snapmart.llm.chains` to fit. Scoring uses each document's full text and needs no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count_if,
    explode,
    forall,
    isnotnull,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    when,
    xxhash64,
)

from snapmart.llm import documents
from snapmart.llm.arrays import SLICE_BYTES, to_list_array, slice_batch
from snapmart.llm.chains import LinkClassifier, SparseRows, fit_chain, predict_chain
from snapmart.llm.storage import write_and_reload

# A term is a lowercase word or a run of punctuation.
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
MAX_EXAMPLES = 50_000
TERMS_PER_CATEGORY = 1_000


def _extract_terms() -> Column:
    return regexp_extract_all(lower(documents.text()), lit(TERM_PATTERN), 0).alias(
        "terms"
    )


def _vectorize_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, SparseRows]]:
    """Yield batch slices with features: the square root of each vocabulary term's relative frequency."""
    vocab = pa.array(vocabulary, pa.string())
    for batch in batches:
        for chunk in slice_batch(
            batch, pc.list_value_length(batch["terms"]), SLICE_BYTES // 4
        ):
            lengths = pc.list_value_length(chunk["terms"]).to_numpy()
            term_ids = (
                pc.index_in(chunk["terms"].flatten(), vocab).fill_null(-1).to_numpy()
            )
            coords = np.repeat(np.arange(len(chunk)), lengths) << 32 | term_ids
            coords, counts = np.unique(coords[term_ids >= 0], return_counts=True)
            row = coords >> 32
            column = coords.astype(np.int32)
            shape = (len(chunk), len(vocab))
            yield chunk, SparseRows(row, column, np.sqrt(counts / lengths[row]), shape)


@dataclass(frozen=True)
class ToxicityChain:
    """A trained classifier chain. Each threshold maximizes its category's out-of-fold F1 score."""

    categories: list[str]
    vocabulary: list[str]
    links: list[LinkClassifier]
    thresholds: list[float]
    f1_scores: list[float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, plus a ``<name>_score`` and a ``<name>`` flag for each category.

        Thresholds are inclusive. Null or empty text scores zero. See :mod:`snapmart.llm.documents`
        for how null ids, duplicate rows, extra columns and empty tables are handled.
        """

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk, features in _vectorize_batches(batches, self.vocabulary):
                scores = predict_chain(self.links, features)
                scores[pc.list_value_length(chunk["terms"]).to_numpy() == 0] = 0
                row_scores = to_list_array(
                    scores.ravel(), np.full(len(chunk), len(self.links))
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "scores": row_scores})

        tokenized = docs.select(documents.doc_id(), _extract_terms())
        columns = []
        for index, (name, threshold) in enumerate(
            zip(self.categories, self.thresholds)
        ):
            score = col("scores")[index]
            columns += [score.alias(f"{name}_score"), (score >= threshold).alias(name)]
        scored = tokenized.mapInArrow(
            score_batches, "doc_id long, scores array<double>"
        )
        return scored.select("doc_id", *columns)


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    terms_per_category: int = TERMS_PER_CATEGORY,
    folds: int = 4,
) -> ToxicityChain:
    """Train one classifier per category, in order. ``categories`` are 0/1 columns of ``labels``.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their id. Identical
    texts share a fold. A document with conflicting labels counts as positive, and one with a null
    id or label is excluded. A category without positive examples flags nothing.
    """
    examples = _sample_training_examples(docs, labels, categories, max_examples, folds)
    vocabulary, feature_mask = _select_terms(
        examples, len(categories), folds, terms_per_category
    )

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, features in _vectorize_batches(batches, vocabulary):
            counts = np.bincount(features.row, minlength=len(chunk))
            term_ids = to_list_array(features.column, counts)
            values = to_list_array(features.value, counts)
            yield chunk.drop_columns("terms").append_column(
                "at", term_ids
            ).append_column("value", values)

    schema = "doc_id long, fold int, labels array<boolean>, at array<int>, value array<double>"
    table = examples.mapInArrow(vectorize, schema).toArrow().sort_by("doc_id")
    term_ids, values, targets = (
        pc.list_flatten(table[n]).to_numpy() for n in ("at", "value", "labels")
    )
    row_ids = pc.list_parent_indices(table["at"]).to_numpy()
    targets = targets.reshape(len(table), len(categories))
    features = SparseRows(row_ids, term_ids, values, (len(table), len(vocabulary)))
    links, oof_scores = fit_chain(
        features, targets, table["fold"].to_numpy(), feature_mask
    )
    thresholds, f1_scores = zip(*map(_best_threshold, oof_scores.T, targets.T))
    return ToxicityChain(
        list(categories), vocabulary, links, list(thresholds), list(f1_scores)
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    limit: int,
    folds: int,
) -> DataFrame:
    """Return ``doc_id``, ``fold``, ``labels`` and ``terms`` for at most ``limit`` documents."""
    label_array = array(*(F.max(col(name).cast("boolean")) for name in categories))
    doc_labels = labels.groupBy(documents.doc_id()).agg(label_array.alias("labels"))
    fully_labelled = doc_labels.filter(forall("labels", isnotnull))
    matched = fully_labelled.join(
        docs.select(documents.doc_id()), "doc_id", "left_semi"
    )
    sample = matched.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select(documents.doc_id(), documents.text()).join(
        broadcast(sample), "doc_id"
    )
    materialized = write_and_reload(
        texts.groupBy("doc_id", "labels").agg(F.max("text").alias("text"))
    )
    fold = pmod(F.hash("text"), lit(folds)).alias("fold")
    return materialized.select("doc_id", fold, "labels", _extract_terms())


def _select_terms(
    examples: DataFrame, num_categories: int, folds: int, limit: int
) -> tuple[list[str], np.ndarray]:
    """Select each category's most overrepresented terms by G-test, holding out each fold in turn.

    Returns the vocabulary and a mask of the terms selected for each category and held-out fold.
    """
    labels = [col("labels")[category] for category in range(num_categories)]
    doc_counts = array(
        *(
            array(
                *(
                    count_if((col("fold") != fold) & label)
                    for label in [*labels, lit(True)]
                )
            )
            for fold in range(folds + 1)
        )
    ).alias("tallies")
    totals = examples.agg(doc_counts).first().tallies
    doc_terms = examples.select(
        "fold", "labels", explode(array_distinct("terms")).alias("term")
    )
    term_counts = doc_terms.groupBy("term").agg(doc_counts)
    candidates = write_and_reload(
        term_counts.filter(col("tallies")[folds][num_categories] > 1)
    )

    def select_top_terms(category: int, fold: int) -> DataFrame:
        prior = (totals[fold][category] + 1) / (totals[fold][-1] + 2)
        positives = col("tallies")[fold][category]
        doc_freq = col("tallies")[fold][num_categories]
        g_score = sum(
            when(count > 0, count * log(count / (doc_freq * expected_rate))).otherwise(
                0
            )
            for count, expected_rate in (
                (positives, prior),
                (doc_freq - positives, 1 - prior),
            )
        )
        ranked = candidates.filter(
            (positives > 1) & (positives > doc_freq * prior)
        ).orderBy(g_score.desc(), "term")
        return ranked.limit(limit).select(lit(category), lit(fold), "term")

    top_term_dfs = (
        select_top_terms(*pair)
        for pair in product(range(num_categories), range(folds + 1))
    )
    selected = reduce(DataFrame.union, top_term_dfs).collect()
    term_to_index = {
        term: index for index, term in enumerate(sorted({row.term for row in selected}))
    }
    feature_mask = np.zeros((num_categories, folds + 1, len(term_to_index)), bool)
    for category, fold, term in selected:
        feature_mask[category, fold, term_to_index[term]] = True
    return list(term_to_index), feature_mask


def _best_threshold(scores: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Return the threshold that maximizes F1, and its F1 score. Ties go to the one nearest 0.5."""
    if not positive.any():
        return float("inf"), 0.0
    thresholds = sorted(
        np.arange(2, 19) / 20, key=lambda threshold: abs(threshold - 0.5)
    )
    predicted = scores >= np.array(thresholds)[:, None]
    f1_scores = (
        2
        * (predicted & positive).sum(axis=1)
        / (predicted.sum(axis=1) + positive.sum())
    )
    return float(thresholds[f1_scores.argmax()]), float(f1_scores.max())
