"""Jobs that run the full service on a data directory and return control totals of its outputs."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom import service
from sensorloom.config import ServiceConfig
from sensorloom.plans import sql
from sensorloom.schemas import OUTPUT_SCHEMAS, SENSORS
from sensorloom.sources.inputs import get_input_dataset
from sensorloom.sources.tables import get_job_dataset
from sensorloom.streaming.replay import replay_feeds


def run_service_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild all_sensors, linear_acceleration_rounded, stats and user_ids from stored feeds."""
    out = get_job_dataset(spark, out_dir)
    config = ServiceConfig(
        feeds={sensor: get_input_dataset(data_dir, sensor) for sensor in SENSORS},
        outputs={name: out / name for name in OUTPUT_SCHEMAS},
    )
    return service.compute_control_totals(service.rebuild(spark, config))


def run_service_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay stored feeds through the four streaming flows, restarting them per input batch."""
    out = get_job_dataset(spark, out_dir)
    replay = replay_feeds(spark, data_dir, out)
    config = ServiceConfig(
        feeds={sensor: replay.inbox(sensor) for sensor in SENSORS},
        outputs={name: out / name for name in OUTPUT_SCHEMAS},
        state_dir=(out / "state").location,
    )
    live_service = service.LiveService(spark, config)
    live_service.catch_up(deliveries=replay.deliveries())
    return service.compute_control_totals(
        {name: live_service.read(name) for name in OUTPUT_SCHEMAS}
    )


CONTROL_TOTALS_SQL = f"""
WITH {sql.FIRST_ROWS}, {sql.counters()}, amounts AS (
    SELECT 'all_sensors' AS dataset, arrival_ms, len(vals) AS amount FROM readings
    UNION ALL
    SELECT 'linear_acceleration_rounded', arrival_ms, 10 * list_count(vals) FROM linear_acceleration
    UNION ALL
    SELECT 'stats', arrival_ms, record_count FROM counters
    UNION ALL
    SELECT 'user_ids', arrival_ms, row_number() OVER (ORDER BY arrival_ms) FROM first_rows
)
SELECT dataset, {sql.day("arrival_ms")} AS day, count(*) AS n_rows,
    coalesce(sum(amount), 0)::BIGINT AS total
FROM amounts GROUP BY ALL"""
