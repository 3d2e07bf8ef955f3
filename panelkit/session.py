"""Session helpers: local sessions for scripts and tests, and the shared folders a job writes to.

Jobs never invent machine-local scratch paths. Output tables go under
``spark.panelkit.output.dir`` when set, otherwise under the session's warehouse
folder; checkpoints go to the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.panelkit.output.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "panelkit",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return _warehouse(spark) + "/panelkit"


def run_path(spark: SparkSession, *parts: str) -> str:
    """A folder of this run's own for the table ``parts``.

    No two runs share a folder, so jobs can run side by side and a result stays
    readable after later runs. Old run folders are left to the operator to prune.
    """
    return "/".join([output_root(spark), *parts, f"run-{uuid.uuid4().hex}"])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting it only when the session has none.

    The cluster's ``spark.checkpoint.dir`` wins; without it the folder is placed
    in the warehouse, which is shared storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    target = configured or (_warehouse(spark) + "/_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def cut_lineage(df):
    """Reliable checkpoint of ``df`` (survives executor loss, unlike a local checkpoint)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: dict[int, str] = {}


def ship_package(spark: SparkSession) -> str:
    """Make this package importable in Python workers (once per SparkContext).

    Zips the installed package next to nothing else and registers it with
    ``addPyFile``, which is how Python code reaches executors on a cluster too.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return _SHIPPED[key]
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="panelkit-pyfiles-")
    archive = os.path.join(folder, "panelkit.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED[key] = archive
    return archive


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
