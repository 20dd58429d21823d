"""Session settings and the shared working folder.

Every operator buckets time in UTC with arithmetic on epoch microseconds, so
results do not depend on the session time zone.  ``build_session`` still pins
UTC so that displayed timestamps match the stored buckets.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def build_session(app_name: str = "chatpulse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the library is tuned for.

    AQE stays on so that shuffle partitions coalesce to the data actually
    present, skewed join partitions split, and small join sides are turned
    into broadcasts only after their runtime size is known.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC so shown timestamps equal stored buckets."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (to a folder every executor can reach); the
    library never falls back to a machine-local folder there.  In local mode,
    when nothing is set, a fresh temporary folder is created and registered
    as the checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            configured = None
    if not configured:
        configured = sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    local = tempfile.mkdtemp(prefix="chatpulse-")
    sc.setCheckpointDir(local)
    return local


def shared_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A stable output folder for ``job`` under the shared checkpoint root.

    The folder is derived from the library version, the job name and the
    input location, so a rerun over the same input lands in the same place
    and replaces its own output instead of adding to it, while a new version
    never resumes a stream checkpoint written by an older one.
    """
    from chatpulse import __version__

    root = f"{checkpoint_root(spark)}/chatpulse-{__version__}"
    if source is None:
        return f"{root}/{job}"
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{root}/{job}/{digest}"
