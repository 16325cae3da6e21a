"""Deduplicate a table containing duplicates, drafts and corrections to the current row per key."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshade.functions.values import all_not_null, nullify_non_finite
from gridshade.operators.rows import repartition_by_keys
from gridshade.operators.runs import latest_in_runs


@dataclass(frozen=True)
class VersionSpec:
    """A record's key and the ordering that determines its current version.

    Attributes:
        keys: the columns that identify a record.
        precedence: the ordering columns. The greatest version is current, with nulls lowest.
    """

    keys: tuple[str, ...]
    precedence: tuple[str, ...]

    def current(
        self, df: DataFrame, together: Sequence[str] = (), in_ranges: bool = False
    ) -> DataFrame:
        """Return the current versions' key and precedence columns, dropping rows with a null key.

        Non-finite numbers are treated as null. Duplicates and row order do not affect the output,
        so results can be merged by applying this again.

        Args:
            together: the keys to partition by; defaults to all keys. A downstream grouping by
                these needs no additional shuffle.
            in_ranges: see `repartition_by_keys`, which also eagerly scans the keys of `df`.
        """
        deduplicate = partial(self._latest, together=together)
        return deduplicate(
            repartition_by_keys(
                self._known(df), together or self.keys, deduplicate, in_ranges
            )
        )

    def current_in_runs(self, df: DataFrame) -> DataFrame:
        """Return the rows of `current`, packed as by `pack_by_period`.

        The keys must start with the station and end with a date.
        """
        *device_keys, date_col = self.keys
        partitioned = repartition_by_keys(
            self._known(df), device_keys, self._latest, near=device_keys[:1]
        )
        return latest_in_runs(partitioned, device_keys, date_col, self.precedence)

    def keyed(self, df: DataFrame) -> DataFrame:
        """Return the rows with no null key column."""
        return df.where(all_not_null(*self.keys))

    def keyless(self, df: DataFrame) -> DataFrame:
        """Return the rows with a null key column, which `current` drops."""
        return df.where(~all_not_null(*self.keys))

    def _known(self, df: DataFrame) -> DataFrame:
        keyed_df = self.keyed(df).select(*self.keys, *self.precedence)
        return keyed_df.withColumns(nullify_non_finite(keyed_df.schema))

    def _latest(self, versions: DataFrame, together: Sequence[str] = ()) -> DataFrame:
        *leading_keys, last_key = dict.fromkeys([*together, *self.keys])
        # This is a sort-based aggregate, which is fastest when the leading column distinguishes rows.
        # Rows that differ only in the last key end up adjacent, so they compress well.
        sort_key = F.shiftleft(F.xxhash64(*leading_keys or [last_key]), 32).bitwiseOR(
            F.shiftrightunsigned(F.xxhash64(last_key), 32)
        )
        return (
            versions.groupBy(sort_key.alias("place"), *self.keys)
            .agg(F.max(F.struct(*self.precedence)).alias("version"))
            .select(*self.keys, "version.*")
        )


LOG_VERSIONS = VersionSpec(
    keys=("station_code", "report_date"),
    precedence=("loaded_at", "check_status", "limit_power", "resource_value"),
)
REGISTRY_VERSIONS = VersionSpec(
    keys=("station_code", "device_full_code"),
    precedence=("template_machine", "device_capacity", "device_type_code"),
)
HISTORY_VERSIONS = VersionSpec(
    keys=("station_code", "device_code", "report_date"),
    precedence=("loaded_at", "inverter_actual_power", "device_capacity"),
)
LIVE_VERSIONS = VersionSpec(
    keys=("station_code", "device_full_code", "data_date"),
    precedence=("loaded_at", "daily_gen", "device_capacity"),
)


def with_normalized_codes(df: DataFrame, code_col: str = "device_code") -> DataFrame:
    """Trim and uppercase manually entered device codes into `device_code`."""
    return df.withColumn("device_code", F.upper(F.trim(code_col)))


def split_by_arrival(df: DataFrame, cutoffs: list[datetime]) -> list[DataFrame]:
    """Split rows by `loaded_at` into `len(cutoffs) + 1` batches; each ascending cutoff starts one."""
    loaded_at = F.col("loaded_at")
    lower_bounds = [
        F.lit(True),
        *(loaded_at >= cutoff for cutoff in cutoffs),
        F.lit(False),
    ]
    return [
        df.where(reached_start & ~reached_end)
        for reached_start, reached_end in pairwise(lower_bounds)
    ]
