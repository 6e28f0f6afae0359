"""Session defaults and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the operators rely on: UTC session clock (instants are compared
# as instants, wall clocks are derived explicitly), ANSI arithmetic, and
# adaptive execution so that skewed shuffle partitions are split at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

#: Interpolated values have many digits, which this packs tighter than Spark's default.
COMPRESSION = "zstd"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the library expects."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    it must be a shared file system path on a cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for this run."""
    return f"{shared_dir(spark)}/wattframe/{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df):
    """Cut lineage by writing ``df`` to the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """``df`` written to the shared folder as compressed columns, to be read more than once."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt_out(df, *keys: str):
    """``df`` by key in as many partitions as shuffles have, for few bytes that take long to work on.

    Spark would join small partitions, and a few tasks would then do all the work.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def input_signature(spark: SparkSession, paths: list[str]) -> tuple:
    """(path, length, modification time) of every file under ``paths``.

    Used to key memoised intermediate results: the same inputs always give
    the same result, and any change to an input file changes the key.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            out.append((p, -1, -1))
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


_MEMO: dict = {}


def memoised(spark: SparkSession, key: tuple, build):
    """Result of ``build()`` kept for this Spark application and key."""
    full = (spark.sparkContext.applicationId, key)
    if full not in _MEMO:
        _MEMO[full] = build()
    return _MEMO[full]


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    The package is zipped once into the shared folder and added with
    ``addPyFile``; a package already installed on the cluster makes this
    harmless.
    """
    import hashlib
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    data = buf.getvalue()
    target = f"{shared_dir(spark)}/wattframe/pkg-{hashlib.sha1(data).hexdigest()[:16]}.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, False)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def require_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC: instants and wall clocks are explicit."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
