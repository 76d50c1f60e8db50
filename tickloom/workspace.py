"""Where jobs keep tables they write between steps.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``; it is
read from the session and never replaced, like a folder given by
``setCheckpointDir``. Only a local session with neither gets a private temporary folder, so tests and notebooks run as is.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

from tickloom.sources.fs import fresh_child

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, else the one the session was given in code.

    A local session with neither gets a private temporary one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if root:
        return root
    if own := spark.sparkContext.getCheckpointDir():
        return own
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="tickloom-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def new_job_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one job's tables and files."""
    return fresh_child(f"{shared_root(spark).rstrip('/')}/tickloom", label)
