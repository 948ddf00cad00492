"""Tests that jobs match their reference SQL on typical, edge-case and empty tables."""

import pytest

from sensorloom.plans import (
    bursts,
    display,
    feeds,
    live,
    messages,
    recordings,
    roster,
    service,
    signals,
    state,
    stats,
    timing,
    usage,
)
from tests.compare import assert_matches_sql, run_sql

SQL_BY_JOB = {
    bursts.burst_threshold_sweep: bursts.THRESHOLD_SWEEP_SQL,
    bursts.concurrent_bursts: bursts.PEAK_CONCURRENCY_SQL,
    bursts.daily_recording_time: bursts.DAILY_RECORDING_TIME_SQL,
    bursts.recording_bursts: bursts.RECORDING_BURSTS_SQL,
    display.clamp_loss_report: display.CLAMP_LOSSES_SQL,
    display.display_downsample: display.DOWNSAMPLED_SQL,
    display.rounded_readings: display.ROUNDED_READINGS_SQL,
    display.unclamped_readings: display.UNCLAMPED_READINGS_SQL,
    feeds.avro_archive_roundtrip: feeds.ARCHIVED_READINGS_SQL,
    feeds.conform_legacy_readings: feeds.CONFORMED_ARCHIVE_SQL,
    feeds.consolidate_sensors: feeds.ALL_SENSORS_SQL,
    feeds.dedupe_resends: feeds.FIRST_ARRIVALS_SQL,
    feeds.latest_readings: feeds.LATEST_READINGS_SQL,
    feeds.merge_legacy_readings: feeds.BACKFILLED_READINGS_SQL,
    feeds.validate_readings: feeds.INVALID_READINGS_SQL,
    live.stream_closed_bursts: live.CLOSED_BURSTS_SQL,
    live.stream_consolidate_sensors: feeds.ALL_SENSORS_SQL,
    live.stream_dedupe_resends: live.DEDUPLICATED_READINGS_SQL,
    live.stream_feed_rates: live.FEED_RATES_SQL,
    live.stream_first_seen: live.FIRST_SEEN_SQL,
    live.stream_latest_stats: live.CURRENT_COUNTERS_SQL,
    live.stream_motion_pairs: live.MOTION_PAIRS_SQL,
    live.stream_motion_windows: live.MOTION_WINDOWS_SQL,
    live.stream_resume_session_stats: live.MIGRATED_STATS_SQL,
    live.stream_resume_user_roster: live.MIGRATED_ROSTER_SQL,
    live.stream_rounded_readings: display.ROUNDED_READINGS_SQL,
    live.stream_session_stats: stats.SESSION_STATS_SQL,
    live.stream_user_roster: roster.ROSTER_SNAPSHOTS_SQL,
    messages.log_offset_gaps: messages.OFFSET_GAPS_SQL,
    messages.schema_version_usage: messages.VERSION_USAGE_SQL,
    recordings.linked_user_ids: recordings.LINKED_USERS_SQL,
    recordings.overlapping_sessions: recordings.OVERLAPPING_SESSIONS_SQL,
    recordings.upsert_recording_sessions: recordings.RECORDING_CATALOGUE_SQL,
    roster.current_roster: roster.CURRENT_ROSTER_SQL,
    roster.first_seen_users: roster.FIRST_SEEN_USERS_SQL,
    roster.new_user_flags: roster.NEW_USER_FLAGS_SQL,
    roster.resume_user_roster: roster.NEW_USERS_SQL,
    roster.roster_changes: roster.ROSTER_CHANGES_SQL,
    roster.user_roster: roster.ROSTER_SNAPSHOTS_SQL,
    service.run_service_batch: service.CONTROL_TOTALS_SQL,
    service.run_service_stream: service.CONTROL_TOTALS_SQL,
    signals.align_sensors: signals.ALIGNED_SENSORS_SQL,
    signals.dominant_frequency: signals.DOMINANT_FREQUENCY_SQL,
    signals.light_exposure: signals.LIGHT_EXPOSURE_SQL,
    signals.motion_window_features: signals.WINDOW_FEATURES_SQL,
    signals.movement_episodes: signals.MOVEMENT_EPISODES_SQL,
    signals.phone_postures: signals.POSTURES_SQL,
    signals.resample_acceleration: signals.RESAMPLED_SQL,
    signals.step_counts: signals.STEP_COUNTS_SQL,
    signals.stuck_sensor_runs: signals.CONSTANT_RUNS_SQL,
    state.restore_user_state: state.RESTORED_STATE_SQL,
    state.resume_session_stats: state.RESUMED_STATS_SQL,
    state.state_changelog_audit: state.CHANGELOG_AUDIT_SQL,
    state.upsert_user_state: state.CURRENT_STATE_SQL,
    stats.arrival_gaps: stats.ARRIVAL_GAPS_SQL,
    stats.device_time_stats: stats.DEVICE_TIME_STATS_SQL,
    stats.latest_stats: stats.LATEST_STATS_SQL,
    stats.session_stats: stats.SESSION_STATS_SQL,
    timing.clock_drift: timing.CLOCK_DRIFT_SQL,
    timing.delivery_lag_percentiles: timing.LAG_PERCENTILES_SQL,
    timing.late_readings: timing.LATE_READINGS_SQL,
    timing.sampling_rates: timing.SAMPLING_RATES_SQL,
    timing.sensor_dropouts: timing.DROPOUTS_SQL,
    usage.daily_active_users: usage.DAILY_ACTIVE_USERS_SQL,
    usage.feed_volume_rollup: usage.VOLUME_ROLLUP_SQL,
    usage.retention_cohorts: usage.RETENTION_SQL,
}

JOBS_WITH_TIES = [
    roster.new_user_flags,
    roster.user_roster,
    state.resume_session_stats,
    stats.arrival_gaps,
    stats.device_time_stats,
    stats.session_stats,
    timing.late_readings,
]


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


@pytest.mark.parametrize("job", JOBS_WITH_TIES)
def test_splitting_skewed_slices_preserves_results(spark, odd_dir, tiny_slices, job):
    assert_matches_sql(job(spark, odd_dir), SQL_BY_JOB[job], odd_dir)


def test_every_reference_query_returns_rows_on_edge_case_tables(odd_dir):
    empty_jobs = [
        job.__name__
        for job, sql in SQL_BY_JOB.items()
        if len(run_sql(sql, odd_dir)[1]) < 1
    ]
    assert empty_jobs == []
