"""Spark settings the jobs are tuned for.

* Adaptive execution re-plans joins and partition counts from runtime sizes:
  it broadcasts a join side only once its measured size is under the
  threshold, coalesces small shuffle partitions and splits skewed ones.
* ``spark.sql.codegen.hugeMethodLimit`` at 8000 bytes: the tick parse fused
  with the bar aggregate compiles to one large method, and the JVM does not
  JIT-compile methods over 8000 bytes of bytecode, so such a stage would run
  interpreted; at this limit Spark runs the stage operator by operator instead.
  Starting the JVMs with ``-XX:-DontCompileHugeMethods`` is the alternative.
* Session time zone UTC only fixes how zoned instants print; results do not
  depend on it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, extra: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply the recommended settings (and any extra ones) to a session builder."""
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder
