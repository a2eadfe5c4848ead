"""Code that runs on Python workers must deserialize without graphlift installed."""

import subprocess
import sys

from pyspark import cloudpickle

from graphlift.llm import (
    hard_negatives,
    html_extraction,
    license_spans,
    licenses,
    prefix_trie,
    quality_features,
    tiles,
    toxicity,
)

LOAD_WITHOUT_PACKAGE = """
import pickle, sys
sys.modules["graphlift"] = None
pickle.load(sys.stdin.buffer)
"""


def test_worker_functions_are_pickled_by_value():
    functions = [
        hard_negatives._find_negatives,
        html_extraction.content_lines,
        license_spans._find_notice_spans,
        licenses._build_token_blocks,
        prefix_trie._chain_segments,
        prefix_trie._aggregate_shard,
        prefix_trie._walk_conversations,
        quality_features.text_features,
        tiles.spanning_links,
        toxicity.ToxicityModel()._assess_block,
    ]
    command = [sys.executable, "-c", LOAD_WITHOUT_PACKAGE]
    subprocess.run(command, input=cloudpickle.dumps(functions), check=True)
