"""Study-wide jobs: building the cleaned dataset and erasing withdrawn participants."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.erasure import UserErasure
from sensorloom.operators import messages, saved_state, study
from sensorloom.plans import service, signals
from sensorloom.schemas import OUTPUT_SCHEMAS
from sensorloom.session import (
    UNSORTED_WRITE_SETTINGS,
    checkpoint_frame,
    run_concurrently,
    settings_applied,
    get_partition_settings,
)
from sensorloom.sources import files
from sensorloom.sources.inputs import (
    read_archive,
    read_input,
    read_readings,
    read_registry,
)
from sensorloom.sources.tables import get_job_dataset, save

log = logging.getLogger(__name__)


def build_study_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge feeds, broker dump and archive into a clean all_sensors, and summarize its recordings.

    Malformed messages and invalid readings go to the quarantine table with their origin and reason.
    The movement_episodes, motion_features and light_exposure tables are then derived solely from
    the stored readings. Any other analysis job can likewise use `out_dir` as its data directory.
    """
    output = get_job_dataset(spark, out_dir)
    messages_df = read_input(spark, data_dir, "sensor_messages")
    registry = read_registry(spark, data_dir)
    readings_df = read_readings(spark, data_dir)
    archive_df = read_archive(spark, data_dir)
    n_rows = sum(df.count() for df in (readings_df, messages_df, archive_df))
    with settings_applied(
        spark, get_partition_settings(spark, n_rows) | UNSORTED_WRITE_SETTINGS
    ):
        decoded_df = checkpoint_frame(
            messages.decode(messages.deduplicate_by_offset(messages_df), registry)
        )
        validated_df = study.union_and_validate_sources(
            readings_df, decoded_df, archive_df
        )
        clean_df = study.deduplicate_across_origins(
            validated_df.filter("reason IS NULL")
        )
        stored_df = save(clean_df, output / "all_sensors", ["sensor"])
        write_tasks = [
            lambda: save(
                validated_df.filter("reason IS NOT NULL"), output / "quarantine"
            ),
            lambda: save(
                signals.movement_episodes(spark, output.location),
                output / "movement_episodes",
            ),
            lambda: signals.motion_window_features(
                spark, output.location, output.location
            ),
            lambda: save(
                signals.light_exposure(spark, output.location),
                output / "light_exposure",
            ),
        ]
        run_concurrently(spark, write_tasks)
    return study.summarize_recordings(stored_df)


def erase_deleted_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Erase users with deleted state from all four outputs, and return before/after row counts.

    Operates on the outputs in `out_dir`. If any is missing, they are first rebuilt from the feeds,
    and the rebuilt versions are deleted once superseded. Jobs never delete data from earlier runs.
    Older directories that still contain an erased user are logged and listed in the
    folders_to_delete table. The erasure is complete once that table is empty.
    """
    output = get_job_dataset(spark, out_dir)
    deleted_users = saved_state.get_deleted_users(
        read_input(spark, data_dir, "state_changelog")
    )
    erasure = UserErasure(
        {name: output / name for name in OUTPUT_SCHEMAS}, deleted_users
    )
    rebuilt_versions = {}
    if any(table.version(spark) is None for table in erasure.tables.values()):
        service.run_service_batch(spark, data_dir, output.location)
        rebuilt_versions = {
            name: table.version(spark) for name, table in erasure.tables.items()
        }

    before_df = checkpoint_frame(
        erasure.daily_counts().select("dataset", "day", "n_rows")
    )
    try:
        erasure.apply()
    finally:
        for name, version in rebuilt_versions.items():
            if erasure.tables[name].version(spark) > version:
                files.delete_dir(spark, (output / name / f"v{version}").location)

    paths_to_delete = [dataset.location for dataset in erasure.leftovers()]
    for path in paths_to_delete:
        log.warning("%s still holds an erased user, and is yours to delete", path)
    folder_col = F.explode(F.lit(paths_to_delete).cast("array<string>")).alias("folder")
    save(spark.range(1).select(folder_col), output / "folders_to_delete")

    after_df = erasure.daily_counts().withColumnRenamed("n_rows", "n_after")
    before_df = before_df.withColumnRenamed("n_rows", "n_before")
    return before_df.join(after_df, ["dataset", "day"], "left").fillna(0)
