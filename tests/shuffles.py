"""Helpers for inspecting the shuffle files of a local Spark session."""

from contextlib import suppress
from pathlib import Path

from shelfrank import scratch


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


def measure_shuffle_bytes(spark, job, settings=None):
    """Return the shuffle bytes written by ``job``.

    The job runs in a new session with the limits in ``settings``. Any DataFrame it returns is fully evaluated.
    """
    session = spark.newSession()
    existing_files = list_shuffle_files(spark)
    session.conf.set(scratch.CLEANUP_SETTING, False)
    for limit, value in (settings or {}).items():
        session.conf.set(limit.setting, value)
    if (df := job(session)) is not None:
        df.write.format("noop").mode("overwrite").save()
    total_bytes = 0
    for path in list_shuffle_files(spark) - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += path.stat().st_size
    return total_bytes
