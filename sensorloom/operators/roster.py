"""Build the roster of known users. Any keyed row, including a tombstone, marks its user as seen.

Readings are first aggregated to one row per user. `first_seen` returns that table and scales to
any number of users. Snapshots collect all ids into a single record, because that is the message
format their consumers expect.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.times import HOUR_MS, SECOND_MS, floor_div
from sensorloom.operators.ordered import with_preceding_aggregates
from sensorloom.schemas import ARRIVAL_ORDER, ROSTER
from sensorloom.session import checkpoint_frame

# The constant key under which every roster record is published.
ROSTER_KEY = 0

_FIRST_SEEN_ORDER = ("first_ms", "first_sensor", "first_seq")
_MIN_SNAPSHOTS_PER_BLOCK = 128
# Use narrow slices because every changelog entry contains a full roster.
_ENTRY_SLICE_WIDTHS = (1_024, 1_024)


def first_seen(readings: DataFrame, *extras: Column) -> DataFrame:
    """Return one row per user with the `FIRST_SEEN` columns, followed by the `extras` aggregates."""
    position = F.struct(
        *(F.col(old).alias(new) for old, new in zip(ARRIVAL_ORDER, _FIRST_SEEN_ORDER))
    )
    users = (
        readings.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(position).alias("first"), *extras)
    )
    return users.select("user_id", "first.*", *users.columns[2:])


def with_roster_size(new_users: DataFrame, n_known: int = 0) -> DataFrame:
    """Add `roster_size`, the rank of each `first_seen` row in arrival order, offset by `n_known`.

    `new_users` is scanned several times, so checkpoint or cache it first. Each sort covers only
    one hour of new users.
    """
    count_agg = {"roster_size": (F.sum, F.lit(1))}
    ranked = with_preceding_aggregates(
        new_users, [], _FIRST_SEEN_ORDER, count_agg, [HOUR_MS]
    )
    return ranked.withColumn("roster_size", F.zeroifnull("roster_size") + (n_known + 1))


def build_roster_snapshots(readings: DataFrame) -> DataFrame:
    """Build one `ROSTER` record per user, listing all users seen up to and including that user."""
    users = checkpoint_frame(first_seen(readings))
    return build_incremental_snapshots(with_roster_size(users), 0, users.count())


def build_incremental_snapshots(
    members: DataFrame, n_published: int, n_members: int
) -> DataFrame:
    """Build the snapshots after the first `n_published`, given all users with their roster_size.

    Snapshots are built in parallel blocks. Each block collects the ids of its largest snapshot once
    and filters them for the others. The block count is capped at the shuffle partition count, so
    the shuffle is linear in the number of users even though the output is quadratic.
    """
    size = F.col("roster_size")
    n_new = n_members - n_published
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_size = max(_MIN_SNAPSHOTS_PER_BLOCK, math.ceil(n_new / n_partitions))
    n_blocks = max(1, math.ceil(n_new / block_size))

    def get_block_index(roster_size: Column) -> Column:
        return floor_div(roster_size - (n_published + 1), block_size)

    blocks = F.sequence(
        F.greatest(get_block_index(size), F.lit(0)), F.lit(n_blocks - 1)
    )
    member = F.struct("user_id", "roster_size", F.col("first_ms").alias("time_ms"))
    new_members = F.filter(
        "members", lambda m: get_block_index(m.roster_size) == F.col("block")
    )
    return (
        members.select(F.explode(blocks).alias("block"), member.alias("member"))
        .repartition(n_blocks, "block")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
        .select("members", F.inline(new_members), _roster_key())
        .withColumn("ids", F.filter("members", lambda m: m.roster_size <= size).user_id)
        .select(ROSTER.names)
    )


def build_full_roster(user_events: DataFrame) -> DataFrame:
    """Build a single record listing all users, timestamped with the latest arrival_ms."""
    users = (
        user_events.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("arrival_ms").alias("last_ms"))
    )
    return users.agg(
        _roster_key(),
        F.zeroifnull(F.max("last_ms")).alias("time_ms"),
        F.count("*").alias("n_users"),
        F.sort_array(F.collect_list("user_id")).alias("ids"),
    )


def with_new_user_flags(readings: DataFrame) -> DataFrame:
    """Add `changed` (true on a user's first row) and `known_users` to every keyed row.

    Marker rows are inserted before and after each user's first row. The running count of opening
    markers is the roster size, and it exceeds the count of closing markers only on first rows.
    """
    positions = [
        F.col(old).alias(new) for old, new in zip(_FIRST_SEEN_ORDER, ARRIVAL_ORDER)
    ]
    markers = checkpoint_frame(first_seen(readings)).select(
        *positions, F.explode(F.lit([-1, 1])).alias("_side")
    )
    keyed_rows = readings.filter(F.col("user_id").isNotNull()).withColumn(
        "_side", F.lit(0)
    )
    marker_side = F.col("_side")
    with_counts = with_preceding_aggregates(
        keyed_rows.unionByName(markers, allowMissingColumns=True),
        keys=[],
        order=[*ARRIVAL_ORDER, "_side"],
        folds={
            "known_users": (F.sum, (marker_side < 0).cast("long")),
            "_closed": (F.sum, (marker_side > 0).cast("long")),
        },
        widths=[SECOND_MS, HOUR_MS // SECOND_MS],
        ties=True,
    )
    is_new_user = (F.col("known_users") > F.col("_closed")).alias("changed")
    return with_counts.filter(marker_side == 0).select(
        *readings.columns, is_new_user, "known_users"
    )


def get_membership_changes(changelog: DataFrame) -> DataFrame:
    """Return saved rosters whose id set differs from the previous one, with added and removed ids."""
    empty_ids = F.array().cast("array<string>")
    ids = F.sort_array(F.array_distinct(F.array_compact("roster.ids")))
    entries = changelog.filter(F.col("roster").isNotNull()).select(
        "entry_id",
        F.zeroifnull("roster.time_ms").alias("time_ms"),
        F.coalesce(ids, empty_ids).alias("ids"),
    )
    prev_entry_agg = {"previous": (F.max, F.struct("entry_id", "ids"))}
    prev_ids = F.coalesce("previous.ids", empty_ids)
    return (
        with_preceding_aggregates(
            entries, [], ["entry_id"], prev_entry_agg, _ENTRY_SLICE_WIDTHS
        )
        .filter(F.col("ids") != prev_ids)
        .select(
            *entries.columns,
            F.array_except("ids", prev_ids).alias("added"),
            F.array_except(prev_ids, "ids").alias("removed"),
        )
    )


def get_latest_entry(changelog: DataFrame) -> DataFrame:
    """Return the latest roster changelog entry, or no rows if the changelog is empty."""
    return changelog.orderBy(F.desc("entry_id")).limit(1)


def explode_user_ids(entry: DataFrame) -> DataFrame:
    """Return the distinct user ids of a changelog entry, one per row."""
    return entry.select(F.explode("roster.ids").alias("user_id")).dropna().distinct()


def _roster_key() -> Column:
    return F.lit(ROSTER_KEY).cast("long").alias("roster_key")
