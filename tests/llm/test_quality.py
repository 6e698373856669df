"""Tests for text quality statistics and learned decision lists."""

from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import col, expr, isnotnull, lit, pmod, xxhash64

from snapmart.llm import queries
from snapmart.llm.decision_lists import first_matching_rule, learn_rules
from snapmart.llm.quality import COUNT_COLUMNS, drop_low_quality, quality_report
from tests.llm.corpus import (
    to_multiset,
    make_docs,
    edge_case_rows,
    random_text,
    read_stored_rows,
    make_dataframe,
    split_words,
)

REPORT_COLUMNS = ("doc_id", *COUNT_COLUMNS, "base_failed")


def create_labels_df(spark, rows):
    return make_dataframe(
        spark, pa.schema([("doc_id", pa.int64()), ("quality", pa.int32())]), rows
    )


def expected_statistics(rows):
    for doc_id, text in rows:
        words = split_words(text)
        ngrams = list(zip(*(words[offset:] for offset in range(5))))
        ngram_counts = Counter(ngrams)
        repeat_starts = [
            start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
        ]
        n_repeated_words = len(
            {start + offset for start in repeat_starts for offset in range(5)}
        )
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        counts = (
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeated_words,
        )
        yield doc_id, *counts, len(words) < 10 or 100 * n_repeated_words > 20 * len(
            words
        )


def test_edge_case_statistics_match_brute_force(scattered):
    repeated_phrase = "v w x y z"
    rows = [
        (1, "a #b\n\na #b\r\n \n \na #b\n<😀>"),
        (2, f"{repeated_phrase} {random_text(2, 40)} {repeated_phrase}"),
        (3, f"{repeated_phrase} {random_text(3, 39)} {repeated_phrase}"),
        (4, "a a a a a a"),
        (5, "a a a a a"),
        (6, "ab c d e f - a bc d e f"),
        (7, random_text(7, 9)),
        (8, random_text(8, 10)),
        *edge_case_rows(),
    ]
    report_df = quality_report(
        make_docs(scattered, rows), create_labels_df(scattered, [])
    )
    assert to_multiset(report_df, *REPORT_COLUMNS) == to_multiset(
        expected_statistics(rows)
    )
    assert all(row.kept != row.base_failed for row in report_df.collect())
    kept_ids = {row.doc_id for row in report_df.filter("kept").collect()}
    assert {2, 8} <= kept_ids and not {3, 7} & kept_ids


def test_learn_rules_recovers_conjunctions_despite_label_noise(spark):
    def random_column(seed):
        return pmod(xxhash64("id", lit(seed)), lit(1000)) / 100

    features_df = spark.range(8000).select(
        "id", *(random_column(seed).alias(name) for seed, name in enumerate("abcd"))
    )
    true_label = expr("a > 7 AND b < 4 OR c < 0.8")
    rules = learn_rules(
        features_df.filter("id < 4000"),
        list("abcd"),
        true_label != (random_column(9) < 0.3),
    )
    learned_conditions = {
        frozenset(condition[:2] for condition in rule.conditions) for rule in rules
    }
    assert {
        frozenset({("a", ">"), ("b", "<")}),
        frozenset({("c", "<")}),
    } <= learned_conditions
    held_out_df = features_df.filter("id >= 4000")
    assert (
        held_out_df.filter(isnotnull(first_matching_rule(rules)) != true_label).count()
        < 60
    )
    sql_predicate = expr(" OR ".join(map(str, rules)))
    assert held_out_df.filter(
        isnotnull(first_matching_rule(rules)) != sql_predicate
    ).isEmpty()


def test_learn_rules_returns_no_rules_for_random_labels(spark):
    features_df = spark.range(3000).selectExpr(
        "pmod(hash(id), 997) AS a", "pmod(hash(id, 1), 7) AS b"
    )
    assert learn_rules(features_df, ["a"], col("b") == 0) == []


def test_drop_low_quality_learns_from_labels_and_preserves_columns(spark):
    def make_one_word_per_line_text(seed):
        return random_text(seed, 40).replace(" ", "\n")

    good_rows = [(doc_id, random_text(doc_id, 20 + doc_id)) for doc_id in range(40)]
    bad_rows = [
        (doc_id, make_one_word_per_line_text(doc_id)) for doc_id in range(40, 70)
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(0, 70, 2)]
    labels += [(0, 0), (2, None), (None, 0), (999, 0)]
    docs_df = make_docs(spark, [*good_rows, good_rows[0], *bad_rows, (70, None)])
    filtered_df = drop_low_quality(docs_df, create_labels_df(spark, labels))
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df, "doc_id", "text") == to_multiset(
        [*good_rows, good_rows[0]]
    )


def test_empty_input_returns_empty_report(spark):
    assert (
        quality_report(
            make_docs(spark, []), create_labels_df(spark, [(1, 0)])
        ).collect()
        == []
    )


def test_rules_generalize_to_held_out_labels(spark, regular):
    docs_df, labels_df = (
        queries.read_table(spark, regular, name) for name in ("documents", "labels")
    )
    report_df = quality_report(docs_df, labels_df.filter("doc_id % 2 = 0")).filter(
        "NOT base_failed"
    )
    confusion_matrix = to_multiset(
        report_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), "quality", "kept"
    )
    assert (
        confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 5
    )
    assert confusion_matrix[1, True] >= 99 * confusion_matrix[1, False]


def test_learned_rules_do_not_flag_long_clean_text_as_repetitive(spark, data_root):
    verdicts_df = queries.quality_verdicts(spark, str(data_root / "sf0.1"))
    long_clean_df = verdicts_df.filter(
        "n_words > 3000 AND n_symbols < 10 AND NOT base_failed"
    )
    assert to_multiset(long_clean_df, "kept").keys() == {(True,)}


def test_quality_verdicts_query_matches_brute_force(spark, regular):
    rows = read_stored_rows(regular, "documents", "doc_id", "text")
    assert to_multiset(
        queries.quality_verdicts(spark, regular), *REPORT_COLUMNS
    ) == to_multiset(expected_statistics(rows))
