"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for naive timestamps, AQE for
# runtime coalescing and skew splitting, Arrow for the pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app: str = "terraroute",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running context first, then from ``spark.checkpoint.dir``.
    Jobs that cut lineage or stage rewrites need it, so a missing setting is an
    error rather than a silent fallback to a machine-local folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            sc.setCheckpointDir(d)
            d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return d.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/terraroute/{label}-{uuid.uuid4().hex[:12]}"


def ensure_package_on_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers when they cannot import it.

    Installed deployments skip this after one tiny probe job; otherwise the
    package is zipped once per context and added with ``addPyFile``, which is
    how Spark distributes driver-side code.
    """
    sc = spark.sparkContext
    if getattr(sc, "_terraroute_on_workers", False):
        return
    try:
        found = sc.parallelize([0], 1).map(
            lambda _: __import__("importlib.util").util.find_spec("terraroute") is not None).first()
    except Exception:
        found = False
    if not found:
        import os
        import tempfile
        import zipfile
        pkg = os.path.dirname(os.path.abspath(__file__))
        root = os.path.dirname(pkg)
        zpath = os.path.join(tempfile.mkdtemp(prefix="terraroute-code-"), "terraroute.zip")
        with zipfile.ZipFile(zpath, "w") as z:
            for base, _, names in os.walk(pkg):
                for n in names:
                    if n.endswith((".py", ".sql")):
                        full = os.path.join(base, n)
                        z.write(full, os.path.relpath(full, root))
        sc.addPyFile(zpath)
    sc._terraroute_on_workers = True
