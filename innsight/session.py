"""Session helpers: a configured local session for development and the shared work folder.

Jobs that persist intermediate tables, model versions or streaming progress write below the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be shared storage on a
cluster (HDFS, object store); only an unset value on a local master is replaced by a fresh
folder of our own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "innsight") -> SparkSession:
    """A local session tuned for development and tests (AQE on, UI off, UTC clock)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, creating a private one only on a local master."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="innsight-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


# Part of every state path. Raise it by hand when stored state can no longer be read by the code.
STATE_FORMAT = "3"


# Session setting that separates independent series of runs over the same inputs (for example a
# benchmark that must start from empty state); unset, reruns share and resume their progress.
STATE_TAG_CONF = "innsight.state.tag"


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, so that a rerun finds its progress, also with newer code."""
    state_tag = spark.conf.get(STATE_TAG_CONF, "") or ""
    tag = hashlib.sha1("\x00".join((STATE_FORMAT, state_tag, *inputs)).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/innsight/{job}/{tag}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``innsight`` importable in Python workers of a local session, once per application.

    Operators that run Python in tasks (grouped pandas functions) call this. On a cluster the
    package is expected to be installed on executors or passed with ``--py-files``; on a local
    master it is zipped into the session's checkpoint folder and added with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    import innsight

    pkg_dir = os.path.dirname(os.path.abspath(innsight.__file__))
    base = shared_dir(spark)
    if "://" in base and not base.startswith("file:"):
        return
    base = base.replace("file://", "").replace("file:", "")
    out_dir = os.path.join(base, "innsight", "_pyfiles")
    os.makedirs(out_dir, exist_ok=True)
    target = os.path.join(out_dir, f"{sc.applicationId}-innsight.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used for small intermediate tables (day-grain series) that several later steps reuse, so the
    booking-grain plan that produced them runs once and a lost executor does not replay it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
