"""Exact traffic and participation reports. Any row with a user_id counts that user as active."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.functions.times import HOUR_MS, floor_div, floor_to, utc_day
from sensorloom.operators.ordered import cumulative_frame

# Label for rollup totals across all sensors or all periods.
ALL = "all"


def volume_rollup(readings: DataFrame) -> DataFrame:
    """Count rows, unusable rows and distinct users per sensor and per UTC hour, day and overall.

    Readings are pre-aggregated by sensor, hour and user before expanding the six grouping sets.
    """
    day = utc_day("hour_ms").cast("string")
    hour = F.format_string(
        "%s %02d", day, F.pmod(floor_div("hour_ms", HOUR_MS), F.lit(24))
    )
    grouping_sets = [
        sensor + period
        for sensor in (["sensor"], [])
        for period in (["hour"], ["day"], [])
    ]
    aggregates = {
        "n_rows": F.sum("rows"),
        "n_keyless": F.sum(
            F.when(F.col("user_id").isNull(), F.col("rows")).otherwise(0)
        ),
        "n_tombstones": F.sum("tombstones"),
        "n_users": F.count_distinct("user_id"),
    }
    return (
        readings.groupBy(
            "sensor", floor_to("arrival_ms", HOUR_MS).alias("hour_ms"), "user_id"
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("time_ms").isNull()).alias("tombstones"),
        )
        .withColumns({"hour": hour, "day": day})
        .groupingSets(grouping_sets, "sensor", "hour", "day")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select(
            F.coalesce("sensor", F.lit(ALL)).alias("sensor"),
            F.coalesce("hour", "day", F.lit(ALL)).alias("period"),
            *aggregates,
        )
    )


def count_active_users_per_day(readings: DataFrame) -> DataFrame:
    """Count active, new, known and weekly active users per day, including days with no activity.

    The unpartitioned windows process at most one row per calendar day.
    """
    day, date = F.col("day"), F.col("date")
    day_window = Window.orderBy(day)
    last_active_day = F.max(F.when(F.col("active") > 0, day)).over(Window.partitionBy())
    window_cols = {
        "known_users": F.sum("new").over(cumulative_frame(day_window)),
        "active_7d": F.sum("weekly_change").over(cumulative_frame(day_window)),
        "unchanged_until": F.least(
            F.date_sub(F.lead(day).over(day_window), 1), last_active_day
        ),
    }
    return (
        _compute_daily_user_deltas(readings)
        .withColumns(window_cols)
        .filter(day <= F.col("unchanged_until"))
        .withColumn("date", F.explode(F.sequence(day, "unchanged_until")))
        .select(
            date.alias("day"),
            F.when(date == day, F.col("active")).otherwise(0).alias("active_users"),
            F.when(date == day, F.col("new")).otherwise(0).alias("new_users"),
            "known_users",
            "active_7d",
        )
    )


def compute_weekly_retention(readings: DataFrame) -> DataFrame:
    """Compute weekly retention for each cohort of new users. Weeks start on Monday (UTC)."""
    # One row per cohort, where `active` maps each week to the cohort's active user count.
    cohorts = (
        _get_active_periods(
            readings, F.trunc(utc_day("arrival_ms"), "week").alias("week")
        )
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", "week")
        .count()
        .groupBy("cohort_week")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias(
                "active"
            )
        )
    )
    last_week = F.max(F.array_max(F.map_keys("active"))).over(Window.partitionBy())
    weeks = F.sequence("cohort_week", "last_week", F.expr("INTERVAL 7 DAYS"))
    return (
        cohorts.withColumn("last_week", last_week)
        .withColumn("week", F.explode(weeks))
        .select(
            "cohort_week",
            (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_no"),
            F.try_element_at("active", "cohort_week").alias("cohort_size"),
            F.zeroifnull(F.try_element_at("active", "week")).alias("n_active"),
        )
        .withColumn("share", F.col("n_active") / F.col("cohort_size"))
    )


def _get_active_periods(readings: DataFrame, period: Column) -> DataFrame:
    return (
        readings.filter(F.col("user_id").isNotNull())
        .select("user_id", period)
        .distinct()
    )


def _compute_daily_user_deltas(readings: DataFrame) -> DataFrame:
    """Compute daily `active` and `new` user counts and the change in weekly active users.

    Each active day counts a user as weekly active until their next active day, up to seven days.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    active_days = _get_active_periods(
        readings, utc_day("arrival_ms").alias("day")
    ).select(
        "day",
        F.lag("day").over(user_window).isNull().alias("is_first"),
        F.least(F.date_add("day", 7), F.lead("day").over(user_window)).alias("expiry"),
    )
    is_start = F.col("end") == 0
    return (
        active_days.select(
            "is_first", F.posexplode(F.array("day", "expiry")).alias("end", "day")
        )
        .groupBy("day")
        .agg(
            F.count_if(is_start).alias("active"),
            F.count_if(is_start & F.col("is_first")).alias("new"),
            F.sum(F.when(is_start, 1).otherwise(-1)).alias("weekly_change"),
        )
    )
