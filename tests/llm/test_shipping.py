"""Tests that task code can be deserialized on executors that do not have snapmart installed."""

import subprocess
import sys

from pyspark import cloudpickle

from snapmart.llm import bpe, minmax, substrings, token_counts, toxicity, warc
from snapmart.llm.pretokens import PreTokenizer


def test_task_code_is_pickled_by_value(tmp_path):
    task_callables = [
        PreTokenizer,
        bpe.BytePairCodec,
        minmax.sign,
        minmax.join_similar,
        substrings.remove_repeated_passages,
        token_counts.count_tokens,
        toxicity.ToxicityChain,
        warc.read_warc,
    ]
    unpickle_script = "import pickle, sys; sys.modules['snapmart'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(task_callables)
    subprocess.run(
        [sys.executable, "-c", unpickle_script], input=pickled, cwd=tmp_path, check=True
    )
