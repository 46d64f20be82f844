"""Tests that task code is pickled by value, so executors do not need the library installed."""

from __future__ import annotations

import importlib
import inspect
import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle

# Functions and classes that are serialized and sent to executors, by module.
EXECUTOR_DEFINITIONS = {
    "pseudo_likelihood": "MaskedModel _terms _train_copy _token_counts",
    "decontamination": "Rules _seeds_of _possible_seeds _leaks_in _word_counts BloomFilter",
    "embedding_dedup": "_compare _leading_coordinates curve_positions Axes",
    "lexical_search": "_segments best_hits terms_of QueryBlock",
    "spelling": "_partners _listed_pairs",
    "extraction": "_main_texts _labelled_blocks ChainModel",
    "layouts": "Layout",
    "warc": "scan_archive _members",
}


@pytest.mark.parametrize("module", EXECUTOR_DEFINITIONS)
def test_task_code_unpickles_without_library_installed(module, tmp_path):
    members = dict(
        inspect.getmembers(importlib.import_module(f"paceline.llm.{module}"))
    )
    pickled = cloudpickle.dumps(
        [members[name] for name in EXECUTOR_DEFINITIONS[module].split()]
    )
    worker_script = "import pickle, sys; sys.modules['paceline'] = None; pickle.load(sys.stdin.buffer)"
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", worker_script]
    subprocess.run(
        command, input=pickled, cwd=tmp_path, env=environment, check=True, timeout=120
    )
