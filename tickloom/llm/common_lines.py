"""Lines that many documents share, removed from all but one of them.

Each long line is known by a 128-bit digest. Counting digests tells which lines are
common. These go into an index in shards: in each, a minimal perfect hash gives
every line a slot of its own in compact arrays, which hold the line's fingerprint,
how many documents have it, and the last of these. Documents then send their lines'
digests to the shards and read the arrays there; texts never meet in a join of lines.

A shard has a bounded number of lines. One that is asked for more often than others,
as the shard of a very frequent line is, works in as many copies as it needs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.llm.hashing import mix
from tickloom.llm.tables import Scratch

# Lines in a shard of the index, and questions that one copy of it answers, about.
SHARD = 100_000
ASKED = 50_000

_BLANKS = b" \t\n\x0b\x0c\r"
# A row without an id counts as the one with the smallest.
_NO_ID = -(1 << 63)


class LineIndex:
    """Arrays over a fixed set of 128-bit digests, addressed by a minimal perfect hash.

    Each level of the hash is a row of bits: a digest's bit is set if no other one of
    those left hashes to it. The digests that collide go to the next level. A digest's
    slot is the number of set bits before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, fingerprint: np.ndarray, documents: np.ndarray, last: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.fingerprint, self.documents, self.last = fingerprint, documents, last
        self.rank = np.cumsum(bits) - bits

    @staticmethod
    def _place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        turned = mix(b + np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        return (mix(a ^ turned) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, a: np.ndarray, b: np.ndarray, documents: np.ndarray, last: np.ndarray) -> LineIndex:
        """The index of distinct digests (a, b), with what is known of each line."""
        sizes, bits, left = [], [], np.arange(len(a))
        while len(left):
            size = 2 * len(left)
            at = cls._place(a[left], b[left], len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            bits.append(alone)
            left = left[~alone[at]]
        index = cls(np.array(sizes, np.int64), np.concatenate(bits), b, documents, last)
        order = np.empty(len(a), np.int64)
        order[index._slots(a, b)] = np.arange(len(a))
        index.fingerprint, index.documents, index.last = b[order], documents[order], last[order]
        return index

    def _slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Each digest's slot; -1, or another digest's slot, for one that isn't in the index."""
        slot = np.full(len(a), -1)
        left, start = np.arange(len(a)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = start + self._place(a[left], b[left], level, size)
            here = self.bits[at]
            slot[left[here]] = self.rank[at[here]]
            left, start = left[~here], start + size
        return slot

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Each digest's slot, or -1 where the fingerprint there is not its own."""
        slot = self._slots(a, b)
        return np.where((slot >= 0) & (self.fingerprint[slot] == b), slot, -1)

    def to_row(self) -> list[bytes]:
        held = (self.sizes, np.packbits(self.bits), self.fingerprint, self.documents, self.last)
        return [x.tobytes() for x in held]

    @classmethod
    def from_row(cls, sizes: bytes, bits: bytes, fingerprint: bytes, documents: bytes, last: bytes) -> LineIndex:
        levels = np.frombuffer(sizes, np.int64)
        spread = np.unpackbits(np.frombuffer(bits, np.uint8), count=int(levels.sum())).astype(bool)
        longs = [np.frombuffer(x, np.int64) for x in (documents, last)]
        return cls(levels, spread, np.frombuffer(fingerprint, np.uint64), *longs)


_INDEX = ("sizes", "bits", "fingerprint", "documents", "last")


def _digests(min_chars: int):
    """id, text_hash, the digest (a, b) of each distinct long line of a text, and the places of its lines."""

    def long_enough(key: bytes) -> bool:
        return len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)

    def run(batches):
        import pyarrow as pa
        from xxhash import xxh3_128_digest

        for batch in batches:
            rows, digests, places = [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary())):
                found: dict[bytes, list[int]] = {}
                for at, line in enumerate((text.as_py() or b"").split(b"\n")):
                    if len(line) >= min_chars and long_enough(key := line.strip(_BLANKS).lower()):
                        found.setdefault(xxh3_128_digest(key), []).append(at)
                rows += [row] * len(found)
                digests += found
                places += found.values()
            pairs = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            own = [batch.column(c).take(pa.array(rows, pa.int64())) for c in ("id", "text_hash")]
            made = [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(places, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*own, *made], ["id", "text_hash", "a", "b", "at"])

    return run


def _unsigned(table, name: str) -> np.ndarray:
    return table.column(name).to_numpy().view(np.uint64)


def _build(table):
    """One row: a shard's index."""
    import pyarrow as pa

    index = LineIndex.build(
        _unsigned(table, "a"), _unsigned(table, "b"), table.column("documents").to_numpy(), table.column("last").to_numpy()
    )
    columns = [table.column("shard").slice(0, 1).combine_chunks(), *(pa.array([x], pa.binary()) for x in index.to_row())]
    return pa.Table.from_arrays(columns, ["shard", *_INDEX])


def _ask(lines, index):
    """The lines that go: common ones, but for those of the last document that has them."""
    gone = lines.select(["id", "text_hash", "at"])
    if not len(index) or not len(lines):
        return gone.slice(0, 0)
    arrays = LineIndex.from_row(*(index.column(c)[0].as_py() for c in _INDEX))
    slot = arrays.find(_unsigned(lines, "a"), _unsigned(lines, "b"))
    return gone.filter((slot >= 0) & (arrays.last[slot] != lines.column("id").to_numpy()))


def _rebuild(text_at: int):
    def run(batches):
        import pyarrow as pa

        for batch in batches:
            counts, dropped, kept = [], [], []
            for text, gone in zip(batch.column(text_at).cast(pa.binary()), batch.column(batch.num_columns - 1)):
                text, gone = text.as_py() or b"", set(gone.as_py() or ())
                counts.append(text.count(b"\n") + 1)
                dropped.append(len(gone))
                kept.append(b"\n".join(x for i, x in enumerate(text.split(b"\n")) if i not in gone) if gone else text)
            made = [pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], [*batch.schema.names[:-1], *_ADDED])

    return run


_ADDED = ("n_lines", "n_dropped", "kept")


def without_common_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """docs with kept: each whole text without the lines that at least min_documents documents have.

    docs needs doc_id, a whole number, and text. Lines are compared without blanks at
    their ends and with A-Z as a-z, and must then have min_chars characters. The
    document with the largest doc_id among those that have a line keeps it, each time
    it occurs there; rows that share this doc_id all do. A NULL doc_id counts as the
    smallest. n_lines counts a text's lines before, n_dropped those that went. A NULL
    text is one empty line. Columns of docs with these names are replaced.
    """
    scratch = Scratch(docs.sparkSession, "common-lines")
    own = [c for c in docs.columns if c.lower() not in _ADDED]
    name = {"id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)), "text_hash": F.xxhash64("text")}
    texts = docs.select(*[c.alias(n) for n, c in name.items()], "text").where(F.octet_length("text") >= min_chars)
    lines = scratch.save(texts.mapInArrow(_digests(min_chars), "id long, text_hash long, a long, b long, at array<int>"))

    common = lines.groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("last"))
    common = scratch.save(common.where(F.col("documents") >= min_documents))
    shard = F.pmod("a", F.lit(1 + common.count() // SHARD)).alias("shard")
    index = common.select(shard, "*").groupBy("shard")
    index = scratch.save(index.applyInArrow(_build, "shard long, " + ", ".join(f"{c} binary" for c in _INDEX)))

    # One small row for each shard.
    copies = lines.groupBy(shard).agg((1 + F.floor(F.count(F.lit(1)) / ASKED)).alias("copies"))
    copies = scratch.save(copies.join(index.select("shard"), "shard", "left_semi"))
    asked = lines.select(shard, "*").join(copies, "shard").withColumn("copy", F.pmod(F.xxhash64("id", "text_hash"), "copies"))
    index = index.join(scratch.again(copies), "shard").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    gone = asked.groupBy("shard", "copy").cogroup(index.groupBy("shard", "copy"))
    gone = gone.applyInArrow(_ask, "id long, text_hash long, at array<int>")
    gone = scratch.save(gone.groupBy("id", "text_hash").agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("gone")))

    # The row's own columns travel under numbers, so that no name can clash.
    read = docs.select(*[docs[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(own)], *[c.alias(n) for n, c in name.items()])
    read = read.join(gone, ["id", "text_hash"], "left").select(*[f"c{i}" for i in range(len(own))], "gone")
    kinds = (T.LongType(), T.LongType(), T.StringType())
    fields = [*read.schema.fields[:-1], *(T.StructField(c, kind) for c, kind in zip(_ADDED, kinds))]
    return read.mapInArrow(_rebuild([c.lower() for c in own].index("text")), T.StructType(fields)).toDF(*own, *_ADDED)
