"""Driver-side file-system calls through Hadoop's FileSystem, so any cluster store works.

Only metadata operations happen here (exists, list, rename); data is always read
and written by Spark tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when path holds at least one visible (not _ or . prefixed) file, at any depth."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Visible files directly inside folder whose name ends with suffix, as full paths."""
    fs, p = _path(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            out.append(st.getPath().toString())
    return sorted(out)


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory())


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Move src to dst in one rename that replaces an existing dst (no moment without a file)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_p = jvm.org.apache.hadoop.fs.Path(src)
    dst_p = jvm.org.apache.hadoop.fs.Path(dst)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_p.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(src_p, dst_p, opts)


def move_new(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder to dst in one rename, which fails if dst exists."""
    jvm = spark.sparkContext._jvm
    dst_p = jvm.org.apache.hadoop.fs.Path(dst)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_p.toUri(), conf)
    fc.rename(jvm.org.apache.hadoop.fs.Path(src), dst_p, spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small file's text, or None if there is no such file."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in one step: readers see the old text or the new one."""
    written = fresh_child(path.rpartition("/")[0], "_written")
    fs, p = _path(spark, written)
    stream = fs.create(p)
    stream.write(bytearray(text.encode()))
    stream.close()
    replace_file(spark, written, path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging output only)."""
    fs, p = _path(spark, path)
    fs.delete(p, True)


def fresh_child(parent: str, label: str) -> str:
    """A new, unused folder name under parent."""
    return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
