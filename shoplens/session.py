"""Session helpers: one place for the settings every job relies on."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

UTC = "UTC"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Stream state grows with the number of visitors; this store keeps it on disk, not on the heap, and within a fixed memory.
STATE_ON_DISK = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # The number of rows in the state, which nothing here asks for, costs a lookup with each write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_session(app: str = "shoplens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with UTC labels, AQE and the UI off."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        **STATE_ON_DISK,
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Period labels (hour, day, month) are defined in UTC; pin the session zone.

    Of members that a JSON message repeats, the last one counts.
    """
    for setting, value in (("spark.sql.session.timeZone", UTC), ("spark.sql.variant.allowDuplicateKeys", "true")):
        if spark.conf.get(setting) != value:
            spark.conf.set(setting, value)


def keep_state_on_disk(spark: SparkSession) -> None:
    """Streams started from now on keep their state on disk, unless the session has a store of its own choice.

    A resumed stream keeps the store that it began with.
    """
    if spark.conf.get(STATE_STORE).endswith(".HDFSBackedStateStoreProvider"):
        for setting, value in STATE_ON_DISK.items():
            spark.conf.set(setting, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that jobs write staging tables, stores and stream checkpoints to.

    It is the cluster's ``spark.checkpoint.dir``, the same on every call, so
    a job's run folders are stable.  Only a local-mode session without one
    gets a fresh folder of its own; on a cluster a missing setting is an
    error, because a machine-local folder would not survive the loss of the
    machine.  The context's checkpoint folder (for ``DataFrame.checkpoint``)
    is set under it once.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="shoplens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str, run_id: str | int | None = None) -> str:
    """The folder under the checkpoint root for one run of one job.

    With a ``run_id`` the folder is ``<name>/run=<run_id>``, the same on every
    attempt, so rerunning a run overwrites its own outputs; without one each
    call gets a new folder.
    """
    root = checkpoint_root(spark)
    path = f"{root}/{name}/run={run_id}" if run_id is not None else f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


_SHIPPED_FLAG = "shoplens.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers before a Python-side operator runs.

    Workers unpickle functions by module name.  The package is zipped once per
    session on the driver, and ``addPyFile`` hands it to every executor.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="shoplens-package-"), "shoplens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")
