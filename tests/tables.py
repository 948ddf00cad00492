"""Helpers for building, writing and reading small input tables."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorloom.schemas import INPUT_SCHEMAS, SENSORS
from sensorloom.sources.datasets import Dataset
from sensorloom.sources.tables import read_latest_snapshot

# Monday, 4 March 2024, 00:00 UTC.
T0 = 1_709_510_400_000


def to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples that follow the column order of `schema`."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a JVM-backed DataFrame from tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    sql_type: str,
    values: Iterable,
) -> list:
    """Apply a column function to `values` of type `sql_type` and return the results in order."""
    df = frame(spark, [(value,) for value in values], f"value {sql_type}")
    return df.select(function(df.value)).toArrow().column(0).to_pylist()


def generate_float32_samples() -> list[float]:
    """Sample the float32 range: random bits, sensor-like values, rounding ties, powers of two."""
    rng = np.random.default_rng(0)
    powers = np.float32(2) ** np.arange(-149, 128, dtype=np.float32)
    edge_cases = [
        0,
        math.inf,
        math.nan,
        3.4028235e38,
        5e-9,
        21.474836,
        21.474838,
        999.9999,
        1000,
    ]
    magnitudes = np.concatenate(
        [
            rng.integers(0, 0x7F800000, 3000, dtype=np.uint32).view(np.float32),
            rng.exponential(3, 3000).astype(np.float32),
            np.arange(400, dtype=np.float32) / 128,
            *(np.nextafter(powers, np.float32(toward)) for toward in (0, math.inf)),
            powers,
            np.float32(edge_cases),
        ]
    )
    return [*magnitudes.tolist(), *(-magnitudes).tolist()]


def make_reading(
    seq: int, user_id: str | None, offset_ms: int, **fields: object
) -> tuple:
    """Build a feed row with event and arrival time T0 + `offset_ms`. `fields` override defaults."""
    row = {"seq": seq, "user_id": user_id, "time_ms": T0 + offset_ms, "session_id": "s"}
    return tuple(
        (
            row | {"vals": [1.0, 2.0, 2.0], "arrival_ms": T0 + offset_ms} | fields
        ).values()
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def load(data_dir: str, name: str) -> list[Row]:
    """Load the rows of one input table."""
    return [
        Row(**row)
        for row in pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
    ]


def load_readings(data_dir: str, sensors: tuple[str, ...] = SENSORS) -> list[Row]:
    """Load feed rows in arrival order, adding the sensor name and filling the default session."""
    rows = []
    for sensor in sensors:
        for row in load(data_dir, sensor):
            fields = row.asDict()
            if row.session_id is None and row.time_ms is not None:
                fields["session_id"] = ""
            rows.append(Row(sensor=sensor, **fields))
    return sorted(rows, key=lambda row: (row.arrival_ms, row.sensor, row.seq))


def write_stream_file(source_dir: Path, rows: list[tuple], schema: StructType) -> None:
    """Atomically add a file to `source_dir` so a running stream never reads a partial file."""
    source_dir.mkdir(parents=True, exist_ok=True)
    name = f"{len(list(source_dir.iterdir()))}.parquet"
    pq.write_table(to_arrow_table(rows, schema), source_dir / f".{name}")
    (source_dir / f".{name}").rename(source_dir / name)


def read_saved_table(spark: SparkSession, table_path: Path) -> DataFrame:
    """Read the latest snapshot of a table written by a batch job."""
    return read_latest_snapshot(spark, Dataset(str(table_path)))
