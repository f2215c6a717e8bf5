"""Small file-system calls through Hadoop's FileSystem, so any storage Spark reads works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """TRUE when ``path`` exists."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    """TRUE when ``path`` is a folder."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def has_entries(spark: SparkSession, path: str) -> bool:
    """TRUE when ``path`` is a folder with at least one visible entry (one listing call)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return False
    for st in fs.listStatus(p):
        if not _hidden(st.getPath().getName()):
            return True
    return False


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path``."""
    fs, p = _fs_and_path(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def _hidden(name: str) -> bool:
    """Spark's rule: '.' or '_' prefixed names are hidden, partition folders ('k=v') are not."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(path, bytes) of the visible data files under ``path``, recursively."""
    fs, p = _fs_and_path(spark, path)
    out = []
    if not fs.exists(p):
        return out
    p = fs.makeQualified(p)
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        rel = st.getPath().toString()[len(p.toString()):]
        if any(_hidden(seg) for seg in rel.split("/") if seg):
            continue
        out.append((st.getPath().toString(), int(st.getLen())))
    return out
