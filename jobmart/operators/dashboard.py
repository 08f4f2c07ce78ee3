"""Dashboard queries. The SQL templates also define the mart's views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collate

from jobmart.functions.times import timestamp_lit
from jobmart.operators.activity import ESTIMATE

# Read the latest key from the refresh log, not the snapshots, so a refresh with no running jobs
# empties the view and a refresh that stopped before being logged is never visible.
_PUBLISHED_SNAPSHOT_SQL = """
    SELECT * FROM {snapshots} WHERE RefreshKey = (SELECT max(RefreshKey) FROM {refresh_log})
"""
CURRENT_ACTIVE_JOBS_SQL = f"""
    SELECT RefreshKey, coalesce(name, job_id) AS JobName, {", ".join(ESTIMATE)}
    FROM ({_PUBLISHED_SNAPSHOT_SQL}) LEFT JOIN {{job_dim}} USING (job_id)
"""
LAST_REFRESH_SQL = "SELECT max(RefreshDate) AS LastRefresh FROM {refresh_log}"


def published_snapshot(snapshots: DataFrame, refresh_log: DataFrame) -> DataFrame:
    """Return the snapshot rows for the highest logged refresh key."""
    return snapshots.sparkSession.sql(
        _PUBLISHED_SNAPSHOT_SQL, snapshots=snapshots, refresh_log=refresh_log
    )


def current_active_jobs(
    snapshots: DataFrame, refresh_log: DataFrame, job_dim: DataFrame
) -> DataFrame:
    """Return the latest published snapshot with job names, falling back to the job id."""
    return snapshots.sparkSession.sql(
        CURRENT_ACTIVE_JOBS_SQL,
        snapshots=snapshots,
        refresh_log=refresh_log,
        job_dim=job_dim,
    )


def last_refresh(refresh_log: DataFrame) -> DataFrame:
    """Return one row with the latest refresh time, which is null if the log is empty."""
    return refresh_log.sparkSession.sql(LAST_REFRESH_SQL, refresh_log=refresh_log)


def service_status(services: DataFrame, prefix: str) -> DataFrame:
    """Return the status of services whose name starts with the literal `prefix`, ignoring case."""
    matches_prefix = collate("servicename", "UTF8_LCASE").startswith(prefix)
    return services.where(matches_prefix).select("status_desc")


def expired_snapshots(
    snapshots: DataFrame, refresh_log: DataFrame, today: date
) -> DataFrame:
    """Return the snapshot rows published before `today`. Unpublished rows never expire."""
    expired_refreshes = refresh_log.where(col("RefreshDate") < timestamp_lit(today))
    return snapshots.join(expired_refreshes, "RefreshKey", "left_semi")
