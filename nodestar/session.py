"""Session settings and the shared work folder.

Jobs never pick a machine-local folder on a cluster: scratch tables and
snapshots go under the folder the cluster names in ``spark.checkpoint.dir``.
Only when that setting is absent (a laptop or a test) is a local folder made.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

# Settings the jobs are written for; a cluster may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Disk-backed streaming state: de-duplication keeps every distinct row it has seen.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = "local[*]", app: str = "nodestar",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (conf or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; where none is set, a local one on a single machine.

    On a cluster a missing setting is an error: other machines don't see a local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="nodestar-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for written tables, inside the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return "/".join([base.rstrip("/"), "nodestar", *parts])


def is_missing_path(err: Exception) -> bool:
    """Whether a read failed only because its path does not exist."""
    condition = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    if condition is not None and condition() == "PATH_NOT_FOUND":
        return True
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def local_path(path: str) -> str | None:
    """Plain file-system path behind a ``file:`` URI, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("//", "/", 1) if path.startswith("file://") else path[5:]
    if "://" in path:
        return None
    return os.path.abspath(path)


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make ``nodestar`` importable in Python workers (once per application).

    Jobs that run Python on executors (Arrow-batched data sources and
    ``mapInPandas`` steps) need the package there; it is zipped and added
    with ``addPyFile``, as ``--py-files`` would do at submit time.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId in _SHIPPED:
            return
        pkg = os.path.dirname(os.path.abspath(__file__))
        target = os.path.join(tempfile.mkdtemp(prefix="nodestar-pyfiles-"), "nodestar.zip")
        with zipfile.ZipFile(target, "w") as zf:
            for folder, _, files in os.walk(pkg):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
        sc.addPyFile(target)
        _SHIPPED.add(sc.applicationId)
