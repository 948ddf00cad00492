"""Look up the schema ids of framed messages in a schema registry export."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sensorloom.schemas import INPUT_SCHEMAS
from sensorloom.sources.datasets import Dataset

SENSOR_KEY = "sensor-key"
SENSOR_VALUE = "sensor-value"
ROUNDED_VALUE = "rounded-value"
STATS_VALUE = "stats-value"
ROSTER_KEY = "roster-key"
ROSTER_VALUE = "roster-value"
SUBJECTS = (
    SENSOR_KEY,
    SENSOR_VALUE,
    ROUNDED_VALUE,
    STATS_VALUE,
    ROSTER_KEY,
    ROSTER_VALUE,
)

# Schema ids become literals in query plans, so their count is checked at load time.
MAX_VERSIONS = 10_000


class RegistryError(LookupError):
    """Raised when the registry table cannot supply a required schema id."""


@dataclass(frozen=True)
class Registry:
    """A mapping from schema id to version number for each subject."""

    versions: Mapping[str, Mapping[int, int]]

    @classmethod
    def read(cls, spark: SparkSession, table: Dataset) -> "Registry":
        """Load the service's subjects from a table of schema_id, subject and version_no."""
        subjects_df = table.read(spark, INPUT_SCHEMAS["schema_versions"]).filter(
            F.col("subject").isin(*SUBJECTS)
        )
        rows = subjects_df.select("subject", "schema_id", "version_no").take(
            MAX_VERSIONS + 1
        )
        if len(rows) > MAX_VERSIONS:
            raise RegistryError(
                f"the registry table lists more than {MAX_VERSIONS} versions"
            )
        versions: dict[str, dict[int, int]] = {}
        for subject, schema_id, version_no in rows:
            versions.setdefault(subject, {})[schema_id] = version_no
        return cls(versions)

    def ids(self, subject: str, version_no: int | None = None) -> list[int]:
        """Return the sorted schema ids of `subject`, optionally filtered to one version."""
        version_by_id = self.versions.get(subject, {})
        return sorted(
            schema_id
            for schema_id, version in version_by_id.items()
            if version_no in (None, version)
        )

    def newest(self, subject: str) -> int:
        """Return the subject's highest schema id, which is the one used for publishing."""
        ids = self.ids(subject)
        if not ids:
            raise RegistryError(f"the registry table has no subject {subject!r}")
        return ids[-1]
