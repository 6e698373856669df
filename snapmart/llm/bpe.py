"""Byte-level BPE encoding and decoding of DataFrames.

Both run per partition, without a shuffle, on a few megabytes of text at a time. Each distinct
pre-token in a slice is merged once, by :mod:`snapmart.llm.merges`. The vocabulary is
broadcast and is about the size of the tokenizer file.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from snapmart.llm import documents
from snapmart.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    counts_to_offsets,
    slice_batch,
    slice_text_batches,
)
from snapmart.llm.merges import MergeTable
from snapmart.llm.pretokens import PreTokenizer, byte_alphabet, read_definition

_DECODED_SCHEMA = "doc_id long, ids array<int>, text string"
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class BytePairCodec:
    """A BPE tokenizer loaded from a ``tokenizers`` JSON file, matching that library's output.

    See :mod:`snapmart.llm.documents` for null ids, duplicate rows, extra columns and empty input.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        definition = read_definition(tokenizer_file)
        model = definition["model"]
        if model.get("type", "BPE") != "BPE" or any(
            map(model.get, _UNSUPPORTED_OPTIONS)
        ):
            raise ValueError("Only plain byte-level BPE is supported.")
        self._pretokenizer = PreTokenizer(definition)
        vocab, alphabet = model["vocab"], byte_alphabet()
        self._byte_ids = np.array(
            [vocab[character] for character in alphabet], np.int32
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        token_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        token_bytes |= {
            token_id: token.encode()
            for token, token_id in self._pretokenizer.special_ids.items()
        }
        broadcast = spark.sparkContext.broadcast
        self._merges = broadcast(np.array(merges, np.int32).reshape(-1, 3))
        self._pieces = broadcast(
            pa.array(token_bytes.get(i, b"") for i in range(max(token_bytes) + 1))
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the token ``ids`` of each row's full text.

        No tokens are added, truncated or padded. Special tokens in the text map to their ids, and
        null or empty text yields no ids. Merges of equal rank are applied left to right.
        """
        texts = docs.select(documents.doc_id(), documents.text())
        return texts.mapInArrow(self._encoded, "doc_id long, ids array<int>")

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

        Null and unknown ids are skipped, a null list decodes to an empty string, and invalid
        UTF-8 is replaced with U+FFFD.
        """
        ids = encoded.select(documents.doc_id(), encoded["ids"].cast("array<int>"))
        return ids.mapInArrow(self._decoded, _DECODED_SCHEMA)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run :meth:`encode` and :meth:`decode` in one Python worker per task instead of two."""
        texts = docs.select(documents.doc_id(), documents.text())
        return texts.mapInArrow(
            lambda batches: self._decoded(self._encoded(batches)), _DECODED_SCHEMA
        )

    def _encoded(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge_table = MergeTable(self._merges.value)
        for batch in slice_text_batches(batches):
            pretokenized = [
                self._pretokenizer.split(text) for text in batch["text"].to_pylist()
            ]
            ids = _encode(
                pretokenized,
                merge_table,
                self._byte_ids,
                self._pretokenizer.special_ids,
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    def _decoded(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(
                batch, pc.list_value_length(batch["ids"]), SLICE_BYTES // 4
            ):
                yield chunk.append_column(
                    "text", _decode(chunk["ids"], self._pieces.value)
                )


def _encode(
    pretokenized: list[list[str]],
    merge_table: MergeTable,
    byte_ids: np.ndarray,
    special_ids: dict[str, int],
) -> pa.ListArray:
    """Encode pre-tokenized texts as lists of token ids."""
    # Prepend the special tokens so they get the first dictionary indices and are never merged.
    num_special = len(special_ids)
    words = pa.array(
        list(chain(special_ids, *pretokenized)), pa.string()
    ).dictionary_encode()
    regular_words = words.dictionary[num_special:].cast(pa.binary())
    word_bytes = pc.binary_join(
        to_list_array(regular_words, np.array([len(regular_words)])), b""
    )[0].as_py()
    ids, counts = merge_table.merge_words(
        byte_ids[np.frombuffer(word_bytes, np.uint8)],
        pc.binary_length(regular_words).to_numpy(),
    )
    ids = np.concatenate((np.fromiter(special_ids.values(), np.int32), ids))
    counts = np.concatenate((np.ones(num_special, np.int32), counts))
    ids_by_word = to_list_array(ids, counts).take(words.indices[num_special:])
    text_offsets = counts_to_offsets(
        np.array([len(pretokens) for pretokens in pretokenized])
    )
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(text_offsets), ids_by_word.values
    )


def _decode(ids: pa.ListArray, token_bytes: pa.BinaryArray) -> pa.StringArray:
    flat_ids = ids.flatten()
    in_vocab = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(token_bytes))
    )
    tokens = token_bytes.take(pc.if_else(in_vocab, flat_ids, None)).fill_null(b"")
    joined = pc.binary_join(
        to_list_array(tokens, pc.list_value_length(ids).fill_null(0)), b""
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )
