"""Token counting without encoding the corpus.

Pieces never cross pre-token boundaries, so a document's token count is the sum of frequency times
piece count over its distinct pre-tokens. Piece counts are computed once per distinct pre-token in
the corpus and joined to the frequencies. Token ids are never stored.

The join is split in two to handle skew, since a few pre-tokens occur in nearly every document.
The most common ones are broadcast, which resolves most rows map-side and removes hot keys. The
rest use a shuffle join. The broadcast size affects performance only, never the result.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    inline,
    inline_outer,
    isnull,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
)
from tokenizers import Tokenizer

from snapmart.llm import documents
from snapmart.llm.arrays import to_list_array, slice_text_batches
from snapmart.llm.pretokens import PreTokenizer, byte_alphabet
from snapmart.llm.sentence_pieces import WordSplitter, word_counter
from snapmart.llm.storage import write_and_reload

# Together these limit the broadcast to about 10 MB of data.
COMMON_PRETOKENS = 250_000
_COMMON_PRETOKEN_BYTES = 32


def pretoken_frequencies(
    docs: DataFrame, pretokenizer: PreTokenizer | WordSplitter
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``uses`` (distinct pre-tokens with counts)."""

    def count_pretokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            doc_counters = [
                Counter(pretokenizer.split(text)) for text in batch["text"].to_pylist()
            ]
            pretokens = pa.array(list(chain.from_iterable(doc_counters)), pa.string())
            counts = np.fromiter(
                chain.from_iterable(map(Counter.values, doc_counters)), np.int32
            )
            frequencies = pa.StructArray.from_arrays(
                [pretokens, counts], ["pretoken", "frequency"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "uses": to_list_array(
                        frequencies,
                        np.array([len(counter) for counter in doc_counters]),
                    ),
                }
            )

    return docs.select(documents.doc_id(), documents.text()).mapInArrow(
        count_pretokens,
        "doc_id long, n_bytes long, uses array<struct<pretoken string, frequency int>>",
    )


def byte_level_counter(definition: bytes) -> Callable[[str], int]:
    """Return a function that counts the pieces in a pre-token. A special token counts as one."""
    tokenizer = Tokenizer.from_buffer(definition)
    alphabet = byte_alphabet()
    special_tokens = {
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    }
    tokenize = tokenizer.model.tokenize

    def count_pieces(pretoken: str) -> int:
        if pretoken in special_tokens:
            return 1
        return len(tokenize(pretoken.encode().decode("latin-1").translate(alphabet)))

    return count_pieces


def with_piece_counts(
    vocabulary: DataFrame,
    model: bytes,
    counter_factory: Callable[[bytes], Callable[[str], int]],
) -> DataFrame:
    """Add a ``pieces`` count per ``pretoken``, calling ``counter_factory(model)`` once per task."""
    broadcast_model = vocabulary.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("int")
    def count_pieces_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_pieces = counter_factory(broadcast_model.value)
        for batch in batches:
            yield pa.array(map(count_pieces, batch.to_pylist()), pa.int32())

    return vocabulary.withColumn("pieces", count_pieces_udf("pretoken"))


def count_tokens(
    docs: DataFrame, tokenizer_file: str, common: int = COMMON_PRETOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row.

    Counts match ``sentencepiece`` for a ``.model`` file and ``tokenizers`` otherwise, on the full
    text without truncation, padding or added special tokens. A special token appearing in the
    text is plain text to the former and one token to the latter. Null or empty text has zero
    tokens. See :mod:`snapmart.llm.documents` for null ids, duplicate rows, extra columns and empty
    tables. Texts are pre-tokenized twice to avoid materializing the frequencies.
    """
    model = Path(tokenizer_file).read_bytes()
    if Path(tokenizer_file).suffix == ".model":
        pretokenizer = WordSplitter(model)
        counter_factory = word_counter
    else:
        pretokenizer = PreTokenizer(json.loads(model))
        counter_factory = byte_level_counter
    pretokens = pretoken_frequencies(docs, pretokenizer).select(inline("uses"))
    vocabulary = write_and_reload(
        with_piece_counts(pretokens.groupBy("pretoken").count(), model, counter_factory)
    )
    short_pretokens = vocabulary.filter(
        octet_length("pretoken") <= _COMMON_PRETOKEN_BYTES
    )
    common_pretokens = short_pretokens.filter(
        col("count") > _document_frequency_cutoff(short_pretokens, common)
    ).drop("count")

    doc_cols = ["row", "doc_id", "n_bytes"]
    # Sort so that a retried task assigns the same row ids regardless of input row order.
    frequencies = pretoken_frequencies(
        docs.sortWithinPartitions(*documents.key()), pretokenizer
    )
    numbered_df = frequencies.withColumn("row", monotonically_increasing_id())
    exploded_df = numbered_df.select(*doc_cols, inline_outer("uses"))
    unmatched_pretoken = when(isnull("pieces"), col("pretoken")).alias("pretoken")
    weighted_frequency = col("frequency").cast("long") * coalesce("pieces", lit(1))
    # Per document: one row with the token total for common pre-tokens, plus one per rare pre-token.
    partial_counts = write_and_reload(
        exploded_df.join(broadcast(common_pretokens), "pretoken", "left")
        .groupBy(*doc_cols, unmatched_pretoken)
        .agg(F.sum(weighted_frequency).alias("frequency"))
    )
    common_counts = partial_counts.filter(isnull("pretoken")).withColumn(
        "pieces", lit(1)
    )
    rare_counts = partial_counts.join(vocabulary.drop("count"), "pretoken")
    total_tokens = coalesce(F.sum(col("frequency") * col("pieces")), lit(0))
    return (
        common_counts.unionByName(rare_counts)
        .groupBy(*doc_cols)
        .agg(total_tokens.alias("n_tokens"))
        .drop("row")
    )


def _document_frequency_cutoff(vocabulary: DataFrame, limit: int) -> int:
    """Find a document frequency that at most ``limit`` pre-tokens exceed, using log-scale bins."""
    histogram = vocabulary.groupBy(floor(8 * log2("count"))).agg(
        F.max("count"), count("*")
    )
    for _, max_frequency, num_pretokens in sorted(histogram.collect(), reverse=True):
        limit -= num_pretokens
        if limit < 0:
            return max_frequency
    return 0
