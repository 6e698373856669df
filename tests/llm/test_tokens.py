"""Tests for pre-tokenization, token counts and BPE, using the ``tokenizers`` library as the reference."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from snapmart.llm import queries
from snapmart.llm.bpe import BytePairCodec
from snapmart.llm.pretokens import (
    PreTokenizer,
    byte_alphabet,
    read_definition,
    tokenizer_path,
)
from snapmart.llm.token_counts import count_tokens
from tests.llm.corpus import (
    to_multiset,
    make_docs,
    edge_case_rows,
    random_text,
    read_stored_rows,
    make_dataframe,
)

COUNTING_TOKENIZER_PATH = tokenizer_path(queries.COUNTING_TOKENIZER)
ENCODING_TOKENIZER_PATH = tokenizer_path(queries.ENCODING_TOKENIZER)
EDGE_CASE_CHARS = st.sampled_from(" \n\t'stl1.Σİ\u0301\u1100\u1161\u11a8")
EDGE_CASE_TEXTS = [
    "It's we'LL  they're\n\n  indented\t\ttabs   ",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "e\u0301 \u212b ﬁ 12345 ½ ٣ 日本語のテキスト 한국어 👩\u200d👩\u200d👧 \U0001e900\U00016ff0",
    "a" * 63 + " " + "a" * 64 + " " + "a" * 65 + " " + "=" * 5_001,
    random_text(1, 1_500).replace(" ", ""),
]


def encode_with_reference_tokenizer(path, rows):
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [
        (doc_id, text, encoding.ids)
        for (doc_id, _), text, encoding in zip(rows, texts, encodings)
    ]


@pytest.fixture(
    scope="module",
    params=[COUNTING_TOKENIZER_PATH, ENCODING_TOKENIZER_PATH],
    ids=["folded", "spaced"],
)
def same_split(request):
    pre_tokenizer = PreTokenizer(read_definition(request.param))
    reference = Tokenizer.from_file(request.param)
    alphabet = byte_alphabet()

    def assert_same_split(text):
        normalized = (
            reference.normalizer.normalize_str(text)
            if reference.normalizer is not None
            else text
        )
        expected = [
            word for word, _ in reference.pre_tokenizer.pre_tokenize_str(normalized)
        ]
        actual = [
            word.encode().decode("latin-1").translate(alphabet)
            for word in pre_tokenizer.split(text)
        ]
        assert actual == expected, ascii(text)

    return assert_same_split


def test_pre_tokenizer_matches_reference_across_code_points(same_split):
    for code_point in (
        *range(0xD800),
        *range(0xE000, 0x10100),
        *range(0x1F200, 0x1FC00),
    ):
        same_split("a{0}a 1{0}{0}1 .{0}. {0} \u0301{0}\u0323".format(chr(code_point)))


@settings(max_examples=500, deadline=None, database=None)
@given(st.text(EDGE_CASE_CHARS | st.characters(codec="utf-8")))
def test_pre_tokenizer_matches_reference_on_arbitrary_text(same_split, text):
    same_split(text)


@pytest.mark.parametrize(
    ("path", "common"),
    [
        (COUNTING_TOKENIZER_PATH, 0),
        (COUNTING_TOKENIZER_PATH, 500),
        (ENCODING_TOKENIZER_PATH, 10**5),
    ],
)
def test_token_counts_match_reference_for_any_broadcast_size(scattered, path, common):
    rows = [*enumerate(EDGE_CASE_TEXTS), *edge_case_rows()]
    expected = [
        (doc_id, len(text.encode()), len(ids))
        for doc_id, text, ids in encode_with_reference_tokenizer(path, rows)
    ]
    assert to_multiset(
        count_tokens(make_docs(scattered, rows), path, common)
    ) == to_multiset(expected)


def test_token_counts_match_sentencepiece(spark, regular):
    path = tokenizer_path("piece_bpe_32k.model")
    rng = random.Random(2)
    fragments = ["a", "the", " ", "   ", "\n", "\u2581", "<s>", "\0", "é", "\U0001e900"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS + random_texts), *edge_case_rows()]
    rows += read_stored_rows(regular, "documents", "doc_id", "text")
    encode = SentencePieceProcessor(model_file=path).encode
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert to_multiset(count_tokens(make_docs(spark, rows), path)) == to_multiset(
        expected
    )


def test_encode_matches_reference_and_round_trips(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aabe tion0=é", k=rng.randrange(400))) for _ in range(200)
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS + random_texts), *edge_case_rows()]
    codec = BytePairCodec(spark, ENCODING_TOKENIZER_PATH)
    actual = codec.decode(codec.encode(make_docs(spark, rows))).collect()
    expected = [
        (doc_id, text, tuple(ids))
        for doc_id, text, ids in encode_with_reference_tokenizer(
            ENCODING_TOKENIZER_PATH, rows
        )
    ]
    assert to_multiset(
        (row.doc_id, row.text, tuple(row.ids)) for row in actual
    ) == to_multiset(expected)


def test_decode_matches_reference_on_arbitrary_token_ids(spark):
    rng = random.Random(1)
    reference = Tokenizer.from_file(ENCODING_TOKENIZER_PATH)
    id_sequences = [
        rng.choices([*range(90, 260), 50256, 70000], k=12) for _ in range(300)
    ]
    rows = [*enumerate(id_sequences), (-1, None), (-2, []), (-3, [64, None, -5, 65])]
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])
    decoded_df = BytePairCodec(spark, ENCODING_TOKENIZER_PATH).decode(
        make_dataframe(spark, schema, rows)
    )
    expected = [
        reference.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]
    expected_edge_cases = [(-1, ""), (-2, ""), (-3, "ab")]
    assert to_multiset(decoded_df, "doc_id", "text") == to_multiset(
        [*enumerate(expected), *expected_edge_cases]
    )


def test_codec_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="plain byte-level"):
        BytePairCodec(spark, COUNTING_TOKENIZER_PATH)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_or_blank_input(spark, rows):
    docs_df = make_docs(spark, rows)
    codec = BytePairCodec(spark, ENCODING_TOKENIZER_PATH)
    assert to_multiset(count_tokens(docs_df, COUNTING_TOKENIZER_PATH)) == to_multiset(
        (doc_id, 0, 0) for doc_id, _ in rows
    )
    actual = sorted(map(tuple, codec.decode(codec.encode(docs_df)).collect()))
    assert actual == [(doc_id, [], "") for doc_id, _ in rows]


def test_token_queries_match_reference(spark, regular):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = read_stored_rows(regular, "documents", "doc_id", "text")
    assert to_multiset(queries.token_counts(spark, regular)) == to_multiset(
        (doc_id, len(text.encode()), len(ids), len(ids) > 2048)
        for doc_id, text, ids in encode_with_reference_tokenizer(
            COUNTING_TOKENIZER_PATH, rows
        )
    )
    assert to_multiset(queries.bpe_round_trip(spark, regular)) == to_multiset(
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encode_with_reference_tokenizer(
            ENCODING_TOKENIZER_PATH, rows
        )
    )
