"""Tokens in training order: equal sequences under a keyed permutation, in files of fixed stride.

Texts are encoded and packed into sequences of one length. A Feistel network turns
each sequence's number into its slot; a slot beyond the last one is permuted again
until it falls inside, so every slot is used once. Each shard file holds a range of
slots in order, one record of ids and a line end for each, so a reader finds any
slot by multiplication and goes on from there after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tables import Scratch, shuffles_dropped

# The split pattern that goes with byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROUNDS = 4
PASSES = 4


def permuted(numbers, total: int, key: int):
    """The slot of each number below total, in an order that the key decides (a bijection of 0..total-1)."""
    import numpy as np

    from tickloom.llm.hashing import mix

    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.array(numbers, np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & mask
        for i in range(ROUNDS):
            salt = np.uint64((key * ROUNDS + i + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
            left, right = right, left ^ (mix(right + salt) & mask)
        out[walking] = (left << half) | right
        walking = out >= total
    return out.astype(np.int64)


def read_shard(content: bytes, length: int, first: int = 0):
    """A shard file's sequences as a matrix of ids, from its record first on."""
    import numpy as np

    record = np.dtype([("ids", "<u2", length), ("end", "u1")])
    return np.frombuffer(content, record, offset=first * record.itemsize)["ids"]


def _pack(ranks, length: int):
    def run(batches):
        import base64

        import numpy as np
        import pyarrow as pa
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.value.splitlines())}
        end = max(table.values()) + 1
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        held, owners, size, number = [], [], 0, 0

        def records(last: bool):
            nonlocal held, owners, size, number
            ids = np.concatenate(held) if held else np.zeros(0, "<u2")
            count = -(-size // length) if last else size // length
            filled = np.concatenate([ids, np.full(max(0, count * length - size), end, "<u2")])
            # Each sequence names the documents it has tokens of.
            edges = np.cumsum([n for _, n in owners])
            names, sizes = [d for d, _ in owners], []
            for i in range(count):
                a = int(np.searchsorted(edges, i * length, "right"))
                b = int(np.searchsorted(edges, min((i + 1) * length, size), "left"))
                sizes.append(names[a : b + 1])
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(count, part)),
                    pa.array(np.arange(number, number + count)),
                    pa.array(sizes, pa.list_(pa.int64())),
                    pa.array([filled[i * length : (i + 1) * length].tobytes() for i in range(count)], pa.binary()),
                ],
                ["part", "number", "doc_ids", "ids"],
            )
            rest = ids[count * length :]
            kept, left = [], len(rest)
            for doc_id, n in reversed(owners):
                if left <= 0:
                    break
                kept.append((doc_id, min(n, left)))
                left -= n
            held, owners, size, number = [rest], kept[::-1], len(rest), number + count
            return out

        part = 0
        for batch in batches:
            if len(batch):
                part = batch.column("part")[0].as_py()
            for i in range(len(batch)):
                text = batch.column("text")[i].as_py() or ""
                ids = np.array([*encoding.encode_ordinary(text), end], "<u2")
                held.append(ids)
                owners.append((batch.column("doc_id")[i].as_py(), len(ids)))
                size += len(ids)
                if size >= 1 << 20:
                    yield records(False)
        if size:
            yield records(True)

    return run


def write_token_shards(
    docs: DataFrame, ranks_path: str, path: str, length: int = 1024, per_shard: int = 32768, key: int = 1
) -> DataFrame:
    """Write docs' tokens under path and return where each sequence is: slot, shard, offset (bytes) and doc_ids.

    docs needs doc_id and text. ranks_path is a byte-level rank file of fewer than
    65,536 tokens; the id after its last ends each text and fills a task's last
    sequence. Shard s lies in path/shard=s, one file of at most per_shard records of
    2 * length + 1 bytes: little-endian unsigned 16-bit ids and a line end. A NULL
    text is an empty one and gives its end alone.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "token-shards")
    with open(ranks_path, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    texts = docs.select(F.spark_partition_id().cast("long").alias("part"), F.col("doc_id").cast("long"), "text")
    packed = texts.mapInArrow(_pack(ranks, length), "part long, number long, doc_ids array<long>, ids binary")
    packed = scratch.save(packed)
    # One row for each task that packed texts.
    counts = sorted(map(tuple, packed.groupBy("part").count().collect()))
    first, total = [], 0
    for part, n in counts:
        first.append((part, total))
        total += n

    @F.pandas_udf("long")
    def slot_of(number):
        import pandas as pd

        return pd.Series(permuted(number.to_numpy(), total, key))

    starts = F.broadcast(spark.createDataFrame(first, "part long, first long"))
    placed = packed.join(starts, "part").withColumn("slot", slot_of(F.col("first") + F.col("number")))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / per_shard))
    shards = max(1, -(-total // per_shard))
    records = placed.select("shard", "slot", F.col("ids").cast("string").alias("record"))
    # One task for each shard. The shards are written in PASSES parts, so that only a part of the records is in a shuffle.
    per_pass = -(-shards // PASSES)
    for start in range(0, shards, per_pass):
        here = records.where(F.col("shard").between(start, start + per_pass - 1))
        sent = here.repartitionById(min(per_pass, shards - start), (F.col("shard") - start).cast("int"))
        with shuffles_dropped(spark):
            writer = sent.sortWithinPartitions("shard", "slot").select("shard", "record").write.partitionBy("shard")
            writer.mode("append" if start else "error").text(path, lineSep="\n")
    offset = (F.col("slot") % per_shard) * (2 * length + 1)
    return placed.select("slot", "shard", offset.alias("offset"), "doc_ids")
