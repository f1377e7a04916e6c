"""Helpers for corpus tests: small made-up tables and the tokenizer folder."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def table(spark):
    """A DataFrame of (doc_id, text) rows spread over three partitions."""
    return lambda rows, schema="doc_id bigint, text string": spark.createDataFrame(rows, schema).repartition(3)
