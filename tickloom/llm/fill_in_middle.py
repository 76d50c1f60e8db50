"""Texts rearranged so that a model learns to fill in their middle, and put back in order.

Two cuts split a text into prefix, middle and suffix, each led by a mark. The text
and its marks lie in one buffer in their natural order; neighbouring blocks change
places by three reversals: each block alone, then both together. The same rotation
with the blocks' new lengths undoes it, so the text comes back byte for byte.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.llm.tables import ship_package

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_MARK = len(PREFIX)
_ADDED = {
    "n": T.LongType(),
    "form": T.StringType(),
    "prefix_chars": T.LongType(),
    "middle_chars": T.LongType(),
    "output": T.StringType(),
}


def exchange(buffer: bytearray, start: int, second: int, end: int) -> None:
    """Let the blocks from start to second and from second to end change places."""
    for a, b in ((start, second), (second, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def rearrange_text(text: bytes, first: int, last: int, form: str) -> bytes:
    """A text cut at two byte offsets, as prefix, suffix, middle (psm) or suffix, prefix, middle (spm)."""
    buffer = bytearray(text)
    for at, mark in ((last, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    suffix = last + 2 * _MARK
    exchange(buffer, first + _MARK if form == "psm" else 0, suffix, len(buffer))
    return bytes(buffer)


def restore_text(output: bytes, form: str) -> bytes:
    """The text that rearrange_text was given."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    start = buffer.index(SUFFIX)
    # The block behind the suffix: the middle alone, or the prefix with it.
    moved = buffer.index(MIDDLE if form == "psm" else PREFIX)
    exchange(buffer, start, moved, len(buffer))
    middle = buffer.index(MIDDLE)
    for at in (start + len(buffer) - moved, middle, 0):
        del buffer[at : at + _MARK]
    return bytes(buffer)


def _units(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ASCII letters and each other character starts, and where characters start."""
    letter = (data | 0x20) - np.uint8(97) < 26
    character = (data & 0xC0) != 0x80
    follows = np.zeros(len(data), bool)
    follows[1:] = letter[1:] & letter[:-1]
    follows[ends[:-1][ends[:-1] < len(data)]] = False
    return np.flatnonzero(character & ~follows), character


def _rearrange(at: int, plain_percent: int, spm_percent: int):
    def run(batches):
        import pyarrow as pa

        from tickloom.llm.hashing import text_slices

        for batch in batches:
            draws = batch.column(batch.num_columns - 1).flatten().to_numpy().reshape(-1, 4)
            for row, data, ends in text_slices(batch.column(at)):
                starts, character = _units(data, ends)
                first = np.searchsorted(starts, ends)
                count = np.diff(first)
                drawn = draws[row : row + len(count)]
                cuts = np.sort(drawn[:, :2] % (count[:, None] + 1), axis=1) + first[:-1, None]
                # A cut behind the last unit is the text's end.
                cuts = np.minimum(np.append(starts, len(data))[cuts], ends[1:, None]).tolist()
                out = []
                for i, (first_cut, last_cut) in enumerate(cuts):
                    start = int(ends[i])
                    text = data[start : ends[i + 1]].tobytes()
                    if not text or drawn[i, 2] % 100 >= 100 - plain_percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                        out.append(("plain", None, None, text))
                        continue
                    form = "spm" if drawn[i, 3] % 100 < spm_percent else "psm"
                    chars = [int(np.count_nonzero(character[a:b])) for a, b in ((start, first_cut), (first_cut, last_cut))]
                    out.append((form, *chars, rearrange_text(text, first_cut - start, last_cut - start, form)))
                form, prefix, middle, output = zip(*out)
                made = [
                    pa.array(count),
                    pa.array(form),
                    pa.array(prefix, pa.int64()),
                    pa.array(middle, pa.int64()),
                    pa.array(output, pa.binary()).cast(pa.string()),
                ]
                own = batch.slice(row, len(count)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*own, *made], [*batch.schema.names[:-1], *_ADDED])

    return run


def _restored(batches):
    import pyarrow as pa

    for batch in batches:
        output = batch.column("output").cast(pa.binary()).to_pylist()
        texts = [None if o is None else restore_text(o, f) for o, f in zip(output, batch.column("form").to_pylist())]
        restored = pa.array(texts, pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, restored], [*batch.schema.names, "restored"])


def _draws(key: str | Column, seed: int) -> Column:
    """Four numbers below 2^32 that a row's key and the seed fix. A NULL key is like an empty one."""
    key = F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def rearrange(
    docs: DataFrame, key: str | Column = "doc_id", seed: int = 1, plain_percent: int = 10, spm_percent: int = 20
) -> DataFrame:
    """docs with output, each whole text rearranged for filling in its middle, and how.

    docs needs text and the key that fixes each row's cuts. Cuts fall between units:
    runs of ASCII letters, and single other characters. n counts them. form is plain
    (left as it is), psm or spm; an empty text, one that holds a mark and about
    plain_percent of the others stay plain, and spm_percent of the rest become spm.
    prefix_chars and middle_chars are lengths in characters, NULL for a plain text. A
    NULL text is an empty one. Columns of docs with these names are replaced.
    """
    ship_package(docs.sparkSession)
    own = [c for c in docs.columns if c.lower() not in _ADDED]
    read = docs.select(*[docs[f"`{c}`"] for c in own], _draws(key, seed).alias("form"))
    schema = T.StructType([*read.schema.fields[:-1], *(T.StructField(c, kind) for c, kind in _ADDED.items())])
    at = [c.lower() for c in own].index("text")
    return read.mapInArrow(_rearrange(at, plain_percent, spm_percent), schema)


def restore(rearranged: DataFrame) -> DataFrame:
    """rearranged with restored: the exact text that each output and form were made from.

    A NULL output gives NULL. A column named restored is replaced.
    """
    ship_package(rearranged.sparkSession)
    read = rearranged.drop("restored")
    return read.mapInArrow(_restored, T.StructType([*read.schema.fields, T.StructField("restored", T.StringType())]))
