"""Fault injection and polling helpers for crash recovery tests."""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from sensorloom.sources import files

_FAULT_MESSAGE = "stopped on purpose"


@contextmanager
def crash_at(folder: str, published: bool = False) -> Iterator[None]:
    """Inject a failure when the block publishes a path ending in `folder`.

    The failure occurs just before the publish, or just after it if `published` is true.
    """
    original_publish = files.publish

    def publish_or_fail(spark, staging_path, target):
        should_fail = target.endswith(folder)
        if published or not should_fail:
            original_publish(spark, staging_path, target)
        if should_fail:
            raise RuntimeError(_FAULT_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_FAULT_MESSAGE
    ):
        patch.setattr(files, "publish", publish_or_fail)
        yield


def wait_until(condition: Callable[[], bool], timeout_s: float = 120) -> None:
    """Poll until `condition` is true, failing after `timeout_s` seconds."""
    deadline = time.monotonic() + timeout_s
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)
