"""Optional TOML configuration for the CLI: settings, calendar and database tables."""

import os
import tomllib
from dataclasses import dataclass, field
from datetime import datetime
from string import Template
from typing import Any

from pyspark.sql import SparkSession

from gridshade.clock import RunClock
from gridshade.schemas import SOURCE_TABLES
from gridshade.settings import Settings
from gridshade.sources.database import Database, DatabaseSources, DatabaseTable
from gridshade.sources.tables import Sources

RESULT_TABLE = "result"

ConfigSection = dict[str, Any]


@dataclass(frozen=True)
class Config:
    """A parsed configuration file. All sections are optional.

    Attributes:
        estimate: fields of `Settings`.
        calendar: `lookback_days` and `utc_offset_hours`.
        databases: maps each name to a JDBC `url`, number of `connections` and extra JDBC options.
            `${NAME}` in a value expands to an environment variable, keeping secrets out of the file.
        tables: maps each database-backed source table, or `result`, to its `database`, its `name`
            in that database and an optional `spread_by`.
    """

    estimate: ConfigSection = field(default_factory=dict)
    calendar: ConfigSection = field(default_factory=dict)
    databases: dict[str, ConfigSection] = field(default_factory=dict, repr=False)
    tables: dict[str, ConfigSection] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = self.tables.keys() - {*SOURCE_TABLES, RESULT_TABLE}
        if unknown:
            raise ValueError(
                f"unknown tables in the configuration: {', '.join(sorted(unknown))}"
            )

    @classmethod
    def load(cls, path: str) -> "Config":
        """Read a local TOML file."""
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))

    def settings(self) -> Settings:
        """Build `Settings` from the `estimate` section."""
        return Settings(**self.estimate)

    def clock(self, now: datetime, days: int = 1) -> RunClock:
        """Build a `RunClock` using the `calendar` section."""
        return RunClock(now, days, **self.calendar)

    def sources(self, spark: SparkSession, folder: str | None) -> Sources:
        """Return the source tables, using a database where configured and `folder` otherwise."""
        tables = {
            name: self.table(spark, name)
            for name in self.tables
            if name != RESULT_TABLE
        }
        return DatabaseSources(
            tables, Sources.from_folder(spark, folder) if folder else None
        )

    def table(self, spark: SparkSession, name: str) -> DatabaseTable:
        """Build the `DatabaseTable` configured under `name`."""
        table_config = dict(self.tables[name])
        options = {
            key: Template(str(value)).substitute(os.environ)
            for key, value in self.databases[table_config.pop("database")].items()
        }
        connections = int(options.pop("connections", Database.connections))
        return DatabaseTable(
            Database(spark, options.pop("url"), options, connections), **table_config
        )
