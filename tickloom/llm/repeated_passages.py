"""Passages that occur more than once, found by prefix doubling over sampled positions, and removed.

A passage counts when its bytes also start anywhere else, in the same text or in
another. Ranking every byte position of a corpus would move many times its size,
so ranks are kept at anchors: the positions where a hash of the next bytes is the
smallest for some stretch of possible starts. Equal passages have equal anchors,
so each repeated passage has one near its start.

1. Spark sorts the anchors by the ranks of their next two blocks of bytes and gives
   equal pairs one new rank, then sorts by this rank and those of the two blocks
   behind. After each step the positions whose rank is unique go. Ties are sorted by
   place, so positions of one rank can lie in many tasks.
2. For what is left, Spark compares the whole stretch of passages that an anchor
   stands for. Equal stretches are repeated throughout; only where stretches with
   one start differ, at the edges of a repeat, are single passages compared.
3. All repeated passages of a text are merged to spans and cut out.

Copies of a whole text share its positions, so they add no work; a text that has a
copy and is long enough is removed as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.llm.tables import Scratch, text_key

_BLOCKS = 4
_GRAM = 16
# A rank's lower bits count the ranks of one task; those above name the task.
_TASK_BITS = 40
_SPANS = "array<struct<start:long,end:long>>"


class _Anchors:
    """The anchors of a run of texts, each with the passage starts it stands for."""

    def __init__(self, data, ends, passage: int, block: int):
        import numpy as np

        from tickloom.llm.hashing import Fingerprints, mix

        self.block = block
        reach = passage - _BLOCKS * self.block + 1
        starts = np.ones(len(data) + 1, np.int32)
        long_enough = np.diff(ends) >= passage
        starts[:] = 0
        np.add.at(starts, ends[:-1][long_enough], 1)
        np.add.at(starts, (ends[1:] - passage + 1)[long_enough], -1)
        starts = np.flatnonzero(np.cumsum(starts))
        self.at = self.low = self.high = np.zeros(0, np.int64)
        self.prints = Fingerprints(data)
        if len(starts):
            places = np.arange(len(data) - _GRAM + 1)
            best = mix(self.prints.of(places, places + _GRAM)) >> np.uint64(32) << np.uint64(32)
            best |= places.astype(np.uint64)
            width = 1
            while 2 * width <= reach:
                best = np.minimum(best[:-width], best[width:])
                width *= 2
            chosen = np.minimum(best[starts], best[starts + reach - width]) & np.uint64(0xFFFFFFFF)
            edge = np.flatnonzero(np.diff(chosen) | (np.diff(starts) > 1)) + 1
            first, last = np.concatenate([[0], edge]), np.concatenate([edge, [len(starts)]]) - 1
            self.at, self.low, self.high = chosen[first].astype(np.int64), starts[first], starts[last]
        self.text = np.searchsorted(ends, self.low, "right") - 1


def _ranked(passage: int, block: int):
    """Each text's anchors with the ranks of their next blocks."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        from tickloom.llm.hashing import mix, text_slices

        for batch in batches:
            for start, data, ends in text_slices(batch.column("text")):
                found = _Anchors(data, ends, passage, block)
                if not len(found.at):
                    continue
                keys = batch.column("text_hash").slice(start, len(ends) - 1).to_numpy()
                ranks = [
                    (mix(found.prints.of(found.at + i * found.block, found.at + (i + 1) * found.block)) >> np.uint64(32))
                    .astype(np.uint32)
                    .view(np.int32)
                    for i in range(_BLOCKS)
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[found.text]), pa.array((found.at - ends[found.text]).astype(np.int32))]
                    + [pa.array(r) for r in ranks],
                    ["text_hash", "at", *(f"r{i}" for i in range(_BLOCKS))],
                )

    return run


def _stretches(passage: int, block: int):
    """For each surviving anchor, its start's rank and the rank of the whole stretch of passages."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        from tickloom.llm.hashing import mix, text_slices

        for batch in batches:
            for start, data, ends in text_slices(batch.column("text")):
                found = _Anchors(data, ends, passage, block)
                keys = batch.column("text_hash").slice(start, len(ends) - 1).to_numpy()
                alive = batch.column("alive").slice(start, len(ends) - 1)
                counts = np.diff(alive.offsets.to_numpy())
                wanted = alive.flatten().to_numpy() + np.repeat(ends[:-1], counts)
                keep = np.isin(found.at, wanted)
                at, low, high, text = found.at[keep], found.low[keep], found.high[keep], found.text[keep]
                same_start = mix(found.prints.of(at, at + _BLOCKS * found.block)).view(np.int64)
                whole = mix(found.prints.of(low, high + passage) + (high - low).astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[text]),
                        pa.array(low - ends[text]),
                        pa.array(high - ends[text]),
                        pa.array(same_start),
                        pa.array(whole),
                    ],
                    ["text_hash", "low", "high", "same_start", "whole"],
                )

    return run


def _passages(passage: int):
    """The rank of every single passage that starts in the given stretches."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        from tickloom.llm.hashing import Fingerprints, mix, text_slices

        for batch in batches:
            for start, data, ends in text_slices(batch.column("text")):
                prints = Fingerprints(data)
                for i in range(len(ends) - 1):
                    edges = batch.column("edges")[start + i].as_py()
                    at = np.concatenate([np.arange(e["low"], e["high"] + 1) for e in edges])
                    rank = mix(prints.of(at + ends[i], at + ends[i] + passage)).view(np.int64)
                    key = np.full(len(at), batch.column("text_hash")[start + i].as_py())
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(at), pa.array(rank)], ["text_hash", "at", "rank"])

    return run


def _sorted_ranks(by: list[str]):
    """Sorted rows with rank, one number for all rows equal in by. Unique rows and copies of a row go.

    Equal rows can go on in the next batch or partition, so the first and last rank of each batch stay.
    """

    def run(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        rank, before = TaskContext.get().partitionId() << _TASK_BITS, None
        for batch in batches:
            if not len(batch):
                continue
            rows = np.column_stack([batch.column(c).to_numpy().astype(np.int64) for c in (*by, "text_hash", "at")])
            differs = rows != np.vstack([rows[:1] if before is None else before, rows[:-1]])
            ranks = rank + np.cumsum(differs[:, : len(by)].any(1))
            fresh = differs.any(1)
            fresh[0] |= before is None
            run_of = ranks - ranks[0]
            often = np.bincount(run_of, fresh)[run_of] > 1
            keep = pa.array(fresh & (often | (run_of == 0) | (run_of == run_of[-1])))
            columns = [batch.column(c) for c in batch.schema.names if c != "rank"]
            names = [c for c in batch.schema.names if c != "rank"]
            old = [pa.array(rows[:, i]) for i in range(len(by))]
            made = pa.RecordBatch.from_arrays([*columns, pa.array(ranks), *old], [*names, "rank", *(f"by{i}" for i in range(len(by)))])
            yield made.filter(keep)
            rank, before = int(ranks[-1]), rows[-1:]

    return run


def _reranked(positions: DataFrame, by: list[str], scratch: Scratch) -> DataFrame:
    """positions sorted by the given ranks, with the rank of these together; nearly all unique ones go."""
    order = [*by, "text_hash", "at"]
    held = [f for f in positions.schema.fields if f.name != "rank"]
    old = [f"by{i}" for i in range(len(by))]
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in held), "rank long", *(f"{c} long" for c in old)])
    laid = positions.repartitionByRange(*order).sortWithinPartitions(*order)
    ranked = scratch.save(laid.mapInArrow(_sorted_ranks(by), schema))

    # Where one task ends and the next begins within equal rows, both take the first rank: a row for each task.
    row = F.struct("rank", *old)
    edges = ranked.groupBy(F.shiftright("rank", _TASK_BITS).alias("task")).agg(F.min(row).alias("first"), F.max(row).alias("last"))
    same, before = [], None
    for edge in sorted(edges.collect(), key=lambda e: e["task"]):
        first, last = tuple(edge["first"]), tuple(edge["last"])
        if before is not None and first[1:] == before[1:]:
            same.append((first[0], before[0]))
            last = before if last == first else last
        before = last
    joined = scratch.spark.createDataFrame(same, "rank long, joined long")
    ranked = ranked.drop(*old).join(F.broadcast(joined), "rank", "left")
    return ranked.withColumn("rank", F.coalesce("joined", "rank")).drop("joined")


def _repeated(positions: DataFrame, rank: str, scratch: Scratch) -> DataFrame:
    """The positions whose rank some other position has too."""
    place = F.xxhash64("text_hash", "at")
    names = positions.groupBy(rank).agg(F.min(place).alias("low"), F.max(place).alias("high"))
    names = scratch.save(names.where("low != high").select(rank))
    return scratch.save(positions.join(names, rank, "left_semi"))


def _merged(batches):
    """key and spans: the stretches of a text, which may overlap, as disjoint spans in order."""
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        found = []
        for stretches in batch.column("stretches"):
            start, end = (stretches.values.field(i).to_numpy() for i in (0, 1))
            order = np.argsort(start, kind="stable")
            start, end = start[order], np.maximum.accumulate(end[order])
            first = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
            last = np.append(first[1:], len(start)) - 1
            found.append([{"start": a, "end": b} for a, b in zip(start[first].tolist(), end[last].tolist())])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, kind)], ["key", "spans"])


def _merge(stretches: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """key and spans of each text, from stretches (text_hash, start, end)."""
    own = stretches.groupBy("text_hash").agg(F.collect_list(F.struct("start", "end")).alias("stretches"))
    own = own.join(texts.select("text_hash", "key"), "text_hash").select("key", "stretches")
    return scratch.save(own.mapInArrow(_merged, f"key struct<a:long,b:int,n:int>, spans {_SPANS}"))


def _word_runs(words: int, letters: int):
    """Start, end and rank of every run of so many words in a text's spans, or of letters where a span has no blank."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        from tickloom.llm.hashing import Fingerprints, mix, text_slices, word_edges

        for batch in batches:
            for row, data, ends in text_slices(batch.column("text")):
                prints, (first, last) = Fingerprints(data), word_edges(data, ends)
                behind, ahead = np.append(0, last), np.append(first, len(data))
                for i in range(len(ends) - 1):
                    for span in batch.column("spans")[row + i]:
                        a, b = (int(ends[i]) + span[side].as_py() for side in ("start", "end"))
                        # The whole words in the span.
                        i0, i1 = np.searchsorted(first, a), np.searchsorted(last, b, "right")
                        if i1 - i0 >= words:
                            start, end = first[i0 : i1 - words + 1], last[i0 + words - 1 : i1]
                            # Blanks at both ends go with the words.
                            at, to = np.maximum(a, behind[i0 : i1 - words + 1]), np.minimum(b, ahead[i0 + words : i1 + 1])
                        elif b - a >= letters and not np.isin(data[a:b], (9, 10, 11, 12, 13, 32)).any():
                            edge = np.append(a + np.flatnonzero((data[a:b] & 0xC0) != 0x80), b)
                            at, to = start, end = edge[: max(0, len(edge) - letters)], edge[letters:]
                        else:
                            continue
                        name = np.full(len(at), batch.column("text_hash")[row + i].as_py())
                        made = (name, at - ends[i], to - ends[i], mix(prints.of(start, end)).view(np.int64))
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in made], ["text_hash", "at", "end", "rank"])

    return run


def _cut(text_at: int):
    """The last column, a text's spans, then kept: the text's bytes outside of them."""

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            kept = []
            for text, spans in zip(batch.column(text_at).cast(pa.binary()), batch.column(batch.num_columns - 1)):
                text, parts, at = text.as_py() or b"", [], 0
                for span in spans.as_py():
                    parts.append(text[at : span["start"]])
                    at = span["end"]
                kept.append(b"".join([*parts, text[at:]]) if at else text)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(kept, pa.binary())], [*batch.schema.names, "kept"])

    return run


def _repeated_stretches(stretches: DataFrame, some: DataFrame, passage: int, scratch: Scratch) -> DataFrame:
    """text_hash, start and end of all stretches whose every passage occurs again."""
    place = F.xxhash64("text_hash", "low")
    kinds = stretches.groupBy("same_start", "whole").agg(
        F.min(place).alias("first"), (F.min(place) != F.max(place)).alias("all_repeated")
    )
    kinds = scratch.save(kinds)
    mixed = kinds.groupBy("same_start").agg((F.min("whole") != F.max("whole")).alias("mixed")).where("mixed")
    judged = stretches.join(kinds, ["same_start", "whole"])
    sure = judged.where("all_repeated").select("text_hash", F.col("low").alias("start"), (F.col("high") + passage).alias("end"))
    # One stretch of each kind stands for its equals.
    edges = judged.where(place == F.col("first")).join(scratch.save(mixed), "same_start")
    edges = edges.groupBy("text_hash").agg(F.collect_list(F.struct("low", "high")).alias("edges"))
    single = scratch.save(
        some.select("text_hash", "text")
        .join(edges, "text_hash")
        .mapInArrow(_passages(passage), "text_hash long, at long, rank long")
    )
    single = _repeated(single, "rank", scratch).select("text_hash", F.col("at").alias("start"), (F.col("at") + passage).alias("end"))
    return sure.union(single)


def without_repeats(docs: DataFrame, passage: int = 400, words: int | None = None, letters: int = 200) -> DataFrame:
    """docs with spans and kept: the repeated byte ranges of each text, and the rest of its bytes.

    docs needs text; the other columns stay. spans are disjoint, in order, and
    cover each byte that lies in a string of passage bytes which also starts
    anywhere else in docs, judged on the texts as given. Overlapping occurrences
    count. With words, they cover the runs of so many words that occur again as a
    whole, if these have passage bytes; where a repeat has no blank, so many letters
    stand for the words. kept joins the remaining bytes, which may split a character. A
    NULL text is an empty one, and a text shorter than passage is kept whole. Columns
    of docs named spans or kept are replaced.
    """
    if passage < 100:
        raise ValueError("a passage has at least 100 bytes")
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    texts = docs.select("text", F.xxhash64("text").alias("text_hash")).where(F.octet_length("text") >= passage)
    ranks = [f"r{i}" for i in range(_BLOCKS)]
    # The longer the blocks, the fewer positions only seem repeated; the shorter, the farther anchors lie apart.
    block = passage * (8 if words else 16) // 25 // _BLOCKS
    # Not saved: finding the anchors twice, once to see where to cut the sorted order, is cheaper than storing all.
    blocks = texts.mapInArrow(_ranked(passage, block), "text_hash long, at int, " + ", ".join(f"{r} int" for r in ranks))
    pairs = _reranked(blocks, ranks[:2], scratch).drop(*ranks[:2])
    positions = _reranked(pairs, ["rank", *ranks[2:]], scratch)

    # The texts with repeated positions. Each task first reduces the copies it has to one.
    alive = scratch.save(positions.groupBy("text_hash").agg(F.collect_set("at").alias("alive")))
    once = texts.dropDuplicates(["text_hash"])
    some = scratch.save(once.join(alive, "text_hash").withColumn("key", text_key("text")))
    stretches = scratch.save(
        some.mapInArrow(_stretches(passage, block), "text_hash long, low long, high long, same_start long, whole long")
    )
    if words:  # the runs of words are compared themselves, so a shared start is enough here
        repeated = _repeated(stretches.withColumn("at", F.col("low").cast("int")), "same_start", scratch)
        repeated = repeated.select("text_hash", F.col("low").alias("start"), (F.col("high") + passage).alias("end"))
    else:
        repeated = _repeated_stretches(stretches, some, passage, scratch)
    found = _merge(repeated, some, scratch)

    copies = docs.select(text_key("text").alias("key"), "text").where(F.col("key.n") >= passage)
    if words:
        read = some.select("text_hash", "text", "key").join(found, "key").select("text_hash", "text", "spans")
        runs = scratch.save(read.mapInArrow(_word_runs(words, letters), "text_hash long, at long, end long, rank long"))
        runs = _repeated(runs, "rank", scratch)
        found = _merge(runs.select("text_hash", F.col("at").alias("start"), "end"), some, scratch)
        copies = copies.where(F.size(F.split(F.trim("text"), r"\s+")) >= words)
    copies = copies.groupBy("key").count().where("count > 1").select("key", F.lit(True).alias("copied"))
    changed = scratch.save(found.join(copies, "key", "full"))
    scratch.drop(some)

    # The row's own columns travel under numbers, so that no name can clash.
    own = [c for c in docs.columns if c.lower() not in ("spans", "kept")]
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("key.n").cast("long").alias("end")))
    spans = F.when(F.col("copied"), whole).otherwise(F.coalesce("spans", F.array().cast(_SPANS))).alias("spans")
    read = docs.select(*[docs[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(own)], text_key(docs["text"]).alias("key"))
    read = read.join(changed, "key", "left").select(*[f"c{i}" for i in range(len(own))], spans)
    schema = T.StructType([*read.schema.fields, T.StructField("kept", T.BinaryType())])
    return read.mapInArrow(_cut([c.lower() for c in own].index("text")), schema).toDF(*own, "spans", "kept")
