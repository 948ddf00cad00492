"""Service configuration: dataset locations and formats."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from sensorloom.functions.times import MINUTE_MS
from sensorloom.operators.counters import BURST_GAP_MS
from sensorloom.schemas import OUTPUT_SCHEMAS, SENSORS
from sensorloom.sources.datasets import Dataset
from sensorloom.sources.kafka import is_topic

# Optional tables that the live service can maintain. See `streaming.outputs` for details.
MONITORS = (
    "activities",
    "clean_readings",
    "closed_bursts",
    "feed_rates",
    "first_seen",
    "latest_stats",
    "mistimed_readings",
    "motion_pairs",
    "motion_windows",
)


class ConfigError(ValueError):
    """Raised when the configuration is incomplete or inconsistent."""


@dataclass(frozen=True)
class ServiceConfig:
    """Sources, sinks and settings for the service.

    feeds, outputs: the four input and four output datasets, keyed by name.
    monitors: the subset of `MONITORS` that the live service writes to file sinks.
    state_dir: checkpoint and state directory for the live service.
    registry: schema registry table. Required if any dataset is a Kafka topic.
    state_changelog, roster_changelog: a stopped service's changelogs, used to bootstrap live state.
    model_dir: path to the saved activity model. Required by the `activities` monitor.
    gap_ms: inactivity gap after which a user's counters reset.
    zone: time zone used to format the clock time in stats records.
    disorder_ms: maximum lag between feeds before monitors treat rows as late data.
    """

    feeds: Mapping[str, Dataset]
    outputs: Mapping[str, Dataset]
    monitors: Mapping[str, Dataset] = field(default_factory=dict)
    state_dir: str | None = None
    registry: Dataset | None = None
    state_changelog: Dataset | None = None
    roster_changelog: Dataset | None = None
    model_dir: str | None = None
    gap_ms: int = BURST_GAP_MS
    zone: str = "UTC"
    disorder_ms: int = MINUTE_MS

    def __post_init__(self) -> None:
        for section, names in (("feeds", SENSORS), ("outputs", OUTPUT_SCHEMAS)):
            if set(getattr(self, section)) != set(names):
                raise ConfigError(f"{section} must be exactly: {', '.join(names)}")
        if not set(self.monitors) <= set(MONITORS):
            raise ConfigError(f"monitors must be among: {', '.join(MONITORS)}")
        if len({dataset.location.rstrip("/") for dataset in self.datasets}) < len(
            self.datasets
        ):
            raise ConfigError("two datasets have the same location")
        if any(map(is_topic, self.monitors.values())):
            raise ConfigError("monitors are written to files, not to Kafka topics")
        if self.registry is None and any(map(is_topic, self.datasets)):
            raise ConfigError("Kafka topics need a registry table for their schema ids")
        if "activities" in self.monitors and not self.model_dir:
            raise ConfigError("the monitor activities needs a model_dir")
        if self.gap_ms < 1 or self.disorder_ms < 0:
            raise ConfigError("gap_ms must be positive, and disorder_ms not negative")

    @property
    def datasets(self) -> list[Dataset]:
        """All feeds, outputs and monitors."""
        return [*self.feeds.values(), *self.outputs.values(), *self.monitors.values()]

    @classmethod
    def load(cls, path: str | Path) -> "ServiceConfig":
        """Load the configuration from a TOML file. See the examples directory for the format."""
        try:
            settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
            for section in ("feeds", "outputs", "monitors"):
                tables = settings.get(section, {})
                settings[section] = {
                    name: Dataset(**table) for name, table in tables.items()
                }
            for name in settings.keys() & {
                "registry",
                "state_changelog",
                "roster_changelog",
            }:
                settings[name] = Dataset(**settings[name])
            return cls(**settings)
        except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
            raise ConfigError(f"{path}: {error}") from error
