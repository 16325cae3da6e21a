"""DataFrame size estimates from plan statistics. For file-backed tables, this is the file size."""

from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which is huge without statistics (e.g. JDBC tables)."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()
