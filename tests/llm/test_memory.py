"""Tests that workers release freed memory to the operating system."""

import re
from pathlib import Path

import pytest

from sensorloom.llm.memory import memory_returned

PROC_STATUS_PATH = Path("/proc/self/status")


def get_rss_mb():
    return int(re.search(r"RssAnon:\s+(\d+)", PROC_STATUS_PATH.read_text())[1]) / 1024


@pytest.mark.skipif(
    not PROC_STATUS_PATH.exists(), reason="needs the process table of Linux"
)
def test_releases_freed_memory_from_fragmented_heap():
    with memory_returned():
        buffers = [b"x" * (50_000 + n) for n in range(2_000)]
        buffers = buffers[99::100]
        fragmented_rss_mb = get_rss_mb()
    assert get_rss_mb() < fragmented_rss_mb - 50
