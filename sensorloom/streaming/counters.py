"""Streaming session counters.

A per-user stateful function would pull all of a user's rows in a micro-batch into one Python task.
Instead, each micro-batch runs through the sliced batch operator, seeded from a state table with
one row per user. The table is versioned by batch id, so a replayed batch starts from the same
state, and it can be queried while the stream runs. State never expires, and each batch reads and
writes state only for the users it contains.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sensorloom.operators.counters import BURST_GAP_MS, CountingRule
from sensorloom.schemas import ARRIVAL_ORDER, USER_STATE
from sensorloom.session import cached
from sensorloom.sources.datasets import Dataset
from sensorloom.sources.tables import KeyedTable
from sensorloom.streaming.flows import BatchHandler


class LiveCounters:
    """A micro-batch handler that updates the counters in `state_dir`, initialized from `saved`.

    The optional `output_handler` receives every record in the batch with its counters. Feeds are
    polled separately, so one can lag by a batch. Its records are then clamped to the latest time
    seen for their user. A `saved` timestamp that is ahead of the feeds causes no clamping: the
    first gap after it subtracts time, as in the batch job, and later gaps are measured as usual.
    """

    def __init__(
        self,
        state_dir: Dataset,
        output_handler: BatchHandler | None = None,
        gap_ms: int = BURST_GAP_MS,
        order: Sequence[str] = ARRIVAL_ORDER,
        saved: DataFrame | None = None,
    ):
        self.states = KeyedTable(state_dir, USER_STATE, ["user_id"], initial=saved)
        self._emit = output_handler
        self._counting = CountingRule(gap_ms, order, forward_only=True)

    def __call__(self, readings: DataFrame, batch_id: int) -> None:
        rule = self._counting
        sliced_df = rule.sliced(readings)
        previous_state = self.states.lookup(sliced_df, before=batch_id)
        slices = rule.chain(sliced_df, previous_state, [rule.last_record()])
        if self._emit is None:
            self.states.upsert(rule.per_user(slices), batch_id)
            return
        with cached(slices):
            self.states.upsert(rule.per_user(slices), batch_id)
            self._emit(
                rule.per_record(*rule.bounded(sliced_df, slices, previous_state)),
                batch_id,
            )
