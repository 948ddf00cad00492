"""Erase all data for a set of users from the service's stored outputs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.times import utc_day
from sensorloom.operators.roster import build_roster_snapshots
from sensorloom.schemas import OUTPUT_SCHEMAS
from sensorloom.session import checkpoint_frame
from sensorloom.sources import files
from sensorloom.sources.datasets import Dataset
from sensorloom.sources.tables import SnapshotTable


class UserErasure:
    """Erases the user ids in `users` from the four `outputs` of a rebuild."""

    def __init__(self, outputs: Mapping[str, Dataset], users: DataFrame):
        self._spark = users.sparkSession
        self._users = checkpoint_frame(users.select("user_id").distinct())
        self.tables = {
            name: SnapshotTable(
                outputs[name], schema, ["sensor"] if name == "all_sensors" else []
            )
            for name, schema in OUTPUT_SCHEMAS.items()
        }

    def apply(self) -> None:
        """Publish a new version of each affected output with the target users removed.

        Counters are independent per user, so those rows are simply dropped. Roster snapshot
        numbering depends on earlier users, so snapshots are rebuilt from the filtered all_sensors.
        """
        for name, table in self.tables.items():
            df = table.read(self._spark)
            if not self._holds_any(df):
                continue
            if name == "user_ids":
                table.replace(
                    build_roster_snapshots(self.tables["all_sensors"].read(self._spark))
                )
            else:
                table.replace(df.join(self._users, "user_id", "left_anti"))

    def leftovers(self) -> list[Dataset]:
        """Return old or uncommitted versions that contain a target user or lack a _SUCCESS file."""
        return [
            version_dir
            for table in self.tables.values()
            for version_dir in table.retired_folders(self._spark)
            if not files.exists(self._spark, (version_dir / "_SUCCESS").location)
            or self._holds_any(version_dir.read(self._spark, table.schema))
        ]

    def daily_counts(self) -> DataFrame:
        """Return n_rows and n_users per dataset and UTC day for the current outputs."""
        output_dfs = (table.read(self._spark) for table in self.tables.values())
        return reduce(DataFrame.union, map(_daily_counts, self.tables, output_dfs))

    def _holds_any(self, rows: DataFrame) -> bool:
        user_id = F.explode("ids") if "ids" in rows.columns else F.col("user_id")
        user_ids_df = rows.select(user_id.alias("user_id")).distinct()
        return not user_ids_df.join(self._users, "user_id").isEmpty()


def _daily_counts(name: str, rows: DataFrame) -> DataFrame:
    time_col = "arrival_ms"
    n_users = F.count_distinct("user_id")
    if name == "user_ids":
        # Snapshots are cumulative, so the largest one of each day lists all of its users.
        time_col = "time_ms"
        n_users = F.max(F.array_size("ids")).cast("long")
    by_day = rows.groupBy(F.lit(name).alias("dataset"), utc_day(time_col).alias("day"))
    return by_day.agg(F.count("*").alias("n_rows"), n_users.alias("n_users"))
