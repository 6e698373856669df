"""Quality filtering with a decision list: two fixed rules, then rules learned from labels.

The statistics and rules are native row-level Spark expressions. Statistics are computed once,
without shuffling the text, and each rejected document records the rule that rejected it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from snapmart.llm import documents
from snapmart.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from snapmart.llm.storage import write_and_reload
from snapmart.operators.joins import lookup_join, without

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
BASE_RULES = (
    Rule((Condition("n_words", "<", 10),)),
    Rule((Condition("repeat_word_share", ">", 0.2),)),
)
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Features available to rules in addition to word count. Longer texts repeat more of their words,
# so lexical diversity uses a ratio of logarithms (Herdan's C), which is nearly length-independent.
RATIO_EXPRESSIONS = {
    "mean_word_length": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "repeat_word_share": "try_divide(n_repeat_words, n_words)",
    "word_variety": "try_divide(log1p(n_distinct_words), log1p(n_words))",
    "dup_line_share": "try_divide(n_dup_lines, n_lines)",
    "words_per_line": "try_divide(n_words, n_lines)",
}


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if used per array element."""
    return transform(array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                *(get(sorted_ngrams, index + step)["words"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return least(lit(REPEAT_WINDOW), start - get(duplicate_starts, index - 1))

        return aggregate(
            transform(duplicate_starts, count_newly_covered),
            lit(0),
            lambda acc, x: acc + x,
        )

    # If all hashes are distinct, so are all n-grams, which lets most texts skip the sort.
    distinct_hashes = array_distinct(
        transform(starts, lambda start: xxhash64(*get_ngram(start)))
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(distinct_hashes) == size(starts), 0)
        .otherwise(
            _evaluate_once(
                _evaluate_once(
                    sort_array(transform(starts, build_ngram_struct)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )


def _build_counts_struct(parts: Column) -> Column:
    words, lines = parts["words"], parts["lines"]
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(documents.text(), lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_distinct_words": size(array_distinct(words)),
        "n_lines": size(lines),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Materialize each document's key and :data:`COUNT_COLUMNS`; add :data:`RATIO_EXPRESSIONS`.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the lines that contain a word
    and duplicate an earlier line, and ``n_repeat_words`` the words in 5-grams that occur at least
    twice in the text. All statistics are zero for null or empty text. See
    :mod:`snapmart.llm.documents` for null ids, duplicate rows, extra columns and empty tables.
    """
    lines = F.filter(
        split(documents.text(), "\n"), lambda line: line.rlike(documents.WORD_PATTERN)
    )
    parts = struct(
        documents.words(documents.text()).alias("words"), lines.alias("lines")
    )
    counts_df = write_and_reload(
        docs.select(
            *documents.key(), inline(transform(array(parts), _build_counts_struct))
        )
    )
    return counts_df.withColumns(
        {name: zeroifnull(expr(sql)) for name, sql in RATIO_EXPRESSIONS.items()}
    )


def learn_quality_rules(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn rules that reject documents labelled as bad that pass :data:`BASE_RULES`.

    ``labels`` has ``doc_id`` and ``quality`` (0 for bad, 1 for good) and is used in full.
    Null labels and ids are ignored, and a document with conflicting labels counts as good.
    Returns no rules if there are too few bad examples.
    """
    labels_by_doc = labels.dropna(subset=["doc_id"]).groupBy(documents.doc_id())
    resolved_labels = labels_by_doc.agg(
        F.max(col("quality").cast("int")).alias("quality")
    )
    training_df = lookup_join(
        statistics.filter(isnull(first_matching_rule(BASE_RULES))),
        resolved_labels,
        ["doc_id"],
    )
    return learn_rules(
        training_df, ["n_words", *RATIO_EXPRESSIONS], col("quality") == 0
    )


def apply_quality_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply :data:`BASE_RULES`, then ``rules``, to the output of :func:`compute_text_statistics`.

    Returns ``doc_id``, the :data:`COUNT_COLUMNS`, ``base_failed``, ``kept``, ``rejected_by`` (the
    first matching rule) and ``text_hash``. A value equal to a rule's threshold does not match.
    """
    rejected_by = first_matching_rule([*BASE_RULES, *rules])
    return statistics.select(
        "doc_id",
        *COUNT_COLUMNS,
        isnotnull(first_matching_rule(BASE_RULES)).alias("base_failed"),
        isnull(rejected_by).alias("kept"),
        rejected_by.alias("rejected_by"),
        "text_hash",
    )


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn rules from the labelled documents and run :func:`apply_quality_rules` on the corpus."""
    statistics = compute_text_statistics(docs)
    return apply_quality_rules(statistics, learn_quality_rules(statistics, labels))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows that :func:`quality_report` marks as kept, including duplicates."""
    rejected_df = quality_report(docs, labels).filter(~col("kept"))
    return without(
        documents.pack_rows(docs), rejected_df, documents.DOCUMENT_KEY
    ).select("row.*")
