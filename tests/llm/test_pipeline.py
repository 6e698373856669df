"""Per-stage and end-to-end tests for the corpus pipeline."""

import hashlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from snapmart.llm.pretokens import tokenizer_path
from snapmart.llm.queries import ENCODING_TOKENIZER
from snapmart.llm.storage import write_and_reload
from tests.llm.corpus import (
    to_multiset,
    make_docs,
    replace_random_words,
    edge_case_rows,
    random_text,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def unlabelled(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    labels_df = spark.sql(
        "SELECT 1L AS doc_id, int(NULL) AS quality, int(NULL) AS toxic"
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def run_stages(spark, docs_df, data_dir):
    results, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = write_and_reload(stage(spark, docs_df, data_dir))
        results[name] = docs_df.collect()
    return results


def test_each_stage_processes_previous_stage_output(spark, unlabelled):
    text = random_text(0, 300)
    rows = [
        (1, text),
        (2, text.replace("a", "A")),
        (3, replace_random_words(text, 2, 0)),
        (4, "too short"),
    ]
    rows += [
        (doc_id, random_text(doc_id, 30), "ab"[doc_id % 2]) for doc_id in range(10, 40)
    ]
    results = run_stages(spark, make_docs(spark, rows + edge_case_rows()), unlabelled)
    ids_by_stage = {
        name: to_multiset((row.doc_id,) for row in stage_rows)
        for name, stage_rows in results.items()
    }

    def with_baseline_ids(*extra_ids):
        return to_multiset(
            (doc_id,)
            for doc_id in (*extra_ids, *range(10, 40), 908, -(2**63), 2**63 - 2)
        )

    assert ids_by_stage["quality_rules"] == with_baseline_ids(
        1, 2, 3, 910, 910, 910, None, None
    )
    assert ids_by_stage["exact_dedup"] == with_baseline_ids(2, 3, 910, 910, None, None)
    assert ids_by_stage["near_dedup"] == with_baseline_ids(2, 910, 910, None)
    assert ids_by_stage["mix_sources"].keys() == ids_by_stage["near_dedup"].keys()
    assert all(ids_by_stage["mix_sources"][doc_id,] == 2 for doc_id in range(10, 40))
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(ENCODING_TOKENIZER))
    assert to_multiset(
        (row.doc_id, *row.ids) for row in results["bpe_encoding"]
    ) == to_multiset(
        (row.doc_id, *reference_tokenizer.encode(row.text).ids)
        for row in results["mix_sources"]
    )


def test_empty_input_returns_empty_output_at_every_stage(spark, unlabelled):
    assert not any(run_stages(spark, make_docs(spark, []), unlabelled).values())


def test_end_to_end_run_encodes_each_distinct_text_at_most_twice(spark, regular):
    texts = dict(read_stored_rows(regular, "documents", "doc_id", "text"))
    encoded = to_multiset(
        corpus_pipeline.run(spark, regular), "doc_id", "decoded_sha256"
    )
    assert 0.5 * len(texts) < len(encoded) < 0.9 * len(texts)
    assert set(encoded.values()) == {1, 2}
    assert len({digest for _, digest in encoded}) == len(encoded)
    assert all(
        hashlib.sha256(texts[doc_id].encode()).hexdigest() == digest
        for doc_id, digest in encoded
    )
