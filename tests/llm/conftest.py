"""Shared fixtures for the corpus tests."""

import os
from collections.abc import Iterator

import pytest

from sensorloom.llm.scratch import MAX_BROADCAST_ROWS_SETTING
from sensorloom.session import settings_applied


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def any_tokenizer(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over a tokenizer that drops whitespace and one that preserves it."""
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Treat every intermediate table as too large to broadcast."""
    settings = {
        MAX_BROADCAST_ROWS_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings_applied(spark, settings):
        yield
