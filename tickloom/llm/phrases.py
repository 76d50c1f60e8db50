"""Collocations: phrases of two to four words that occur far more often together than apart.

Every language counts for itself. Words are counted first, then pairs of frequent
words, then longer runs of frequent pairs; a phrase can't be more frequent than its
parts, so nothing frequent is missed. What is frequent travels to the counting tasks
as a filter of fixed size, which may let rare phrases through but never stops a
frequent one.

The counts are then laid out twice, sorted by their words from the first on and from
the last on. In the first order a phrase follows its own beginnings and leads its
extensions to the right; in the second the same holds for its ends and extensions to
the left. One walk along each order finds the counts of all parts, and the two orders
merge on the phrase.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.hashing import Fingerprints, mix, text_slices
from tickloom.llm.tables import Scratch

LONGEST = 4
WORDS = tuple(f"w{i}" for i in range(1, LONGEST + 1))
SCALE = 2_000_000
# Bits of the filter of frequent phrases: eight megabytes.
_FILTER_BITS = 1 << 26

_BLANK, _BREAK = np.zeros(256, bool), np.zeros(256, bool)
_BLANK[[0x09, 0x20]] = True
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True


def _combined(words: list[np.ndarray]) -> np.ndarray:
    """One number for each run of words."""
    total = np.full(len(words[0]), len(words), np.uint64)
    for w in words:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + w)
    return total


class _Words:
    """The words of a run of texts, as numbers below 2^63 that differ between languages."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, languages: np.ndarray):
        apart = _BLANK[data] | _BREAK[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[ends] = True
        before = np.append(True, apart) | edge
        after = np.append(apart, True) | edge
        self.start = np.flatnonzero(before[:-1] & ~apart)
        self.end = np.flatnonzero(after[1:] & ~apart) + 1
        self.text = np.searchsorted(ends, self.start, "right") - 1
        # Two words stand in one piece if neither a break nor a text's end lies between them.
        self.piece = np.cumsum(_BREAK[data])[self.start] + self.text
        prints = Fingerprints(data, fold_case=True).of(self.start, self.end)
        self.number = mix(prints + languages[self.text]) >> np.uint64(1)

    def runs(self, size: int, known_size: int, known: np.ndarray | None) -> np.ndarray:
        """Where runs of size words start, all of whose parts of known_size words pass the filter known."""
        n = len(self.number) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64)
        ok = self.piece[:n] == self.piece[size - 1 :]
        if known is not None:
            m = len(self.number) - known_size + 1
            at = _combined([self.number[i : m + i] for i in range(known_size)]) % np.uint64(_FILTER_BITS)
            passed = known[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0
            for i in range(size - known_size + 1):
                ok &= passed[i : n + i]
        return np.flatnonzero(ok)


def _slices(batch):
    for row, data, ends in text_slices(batch.column("text")):
        languages = batch.column("language").slice(row, len(ends) - 1).to_numpy().view(np.uint64)
        yield row, data, ends, _Words(data, ends, languages)


def _count_words(batches):
    """lang, word, number and count of a slice's words."""
    import pyarrow as pa

    for batch in batches:
        for row, data, _, words in _slices(batch):
            number, first, count = np.unique(words.number, return_index=True, return_counts=True)
            text = data.tobytes()
            found = [text[a:b].lower() for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("lang").take(pa.array(row + words.text[first])),
                    pa.array(found, pa.binary()).cast(pa.string()),
                    pa.array(number.view(np.int64)),
                    pa.array(count),
                ],
                ["lang", "word", "w1", "a"],
            )


def _count_runs(sizes: tuple[int, ...], known_size: int, known):
    """The words' numbers (0 behind the last) and count of a slice's runs of the given sizes."""

    def run(batches):
        import pyarrow as pa

        passing = np.frombuffer(known.value, np.uint8)
        for batch in batches:
            for _, _, _, words in _slices(batch):
                for size in sizes:
                    at = words.runs(size, known_size, passing)
                    if not len(at):
                        continue
                    _, first, count = np.unique(
                        _combined([words.number[at + i] for i in range(size)]), return_index=True, return_counts=True
                    )
                    columns = [words.number[at[first] + i].view(np.int64) for i in range(size)]
                    columns += [np.zeros(len(first), np.int64)] * (LONGEST - size)
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(count)], [*WORDS, "a"])

    return run


def _filter(frequent: DataFrame, size: int):
    """A broadcast filter that the given phrases of size words pass."""

    def bits(batches):
        import pyarrow as pa

        for batch in batches:
            numbers = [batch.column(w).to_numpy().view(np.uint64) for w in WORDS[:size]]
            at = (_combined(numbers) % np.uint64(_FILTER_BITS)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at >> 5), pa.array(np.int64(1) << (at & 31))], ["at", "bits"])

    spark = frequent.sparkSession
    # At most one row for every 32 bits of the filter, however many phrases there are.
    rows = frequent.select(*WORDS[:size]).mapInArrow(bits, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits"))
    table = rows.toArrow()
    made = np.zeros(_FILTER_BITS // 32, "<u4")
    made[table.column("at").to_numpy()] = table.column("bits").to_numpy()
    return spark.sparkContext.broadcast(made.tobytes())


def _walk(counts: DataFrame, order: tuple[str, ...], side: str) -> DataFrame:
    """counts, sorted by the words in order, with the counts of each phrase's first words in that order.

    Adds {side}1 to {side}3, the counts of its first one to three words, and
    {side}_longer, the largest count of a phrase that has one more word at the end.
    """
    laid = counts.repartitionByRange(order[0]).sortWithinPartitions(*order)
    size = F.col("size")
    so_far = Window.partitionBy(order[0]).orderBy(*order[1:])
    for n in range(1, LONGEST):
        # A frequent phrase's beginnings are frequent too, so they stand right before it.
        laid = laid.withColumn(f"{side}{n}", F.last(F.when(size == n, F.col("a")), ignorenulls=True).over(so_far))
    longer = F.lit(None).cast("long")
    for n in range(2, LONGEST):
        extended = F.max(F.when(size == n + 1, F.col("a"))).over(Window.partitionBy(*order[:n]))
        longer = F.when(size == n, extended).otherwise(longer)
    return laid.withColumn(f"{side}_longer", longer)


def _wide(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(20,0)")


def _score() -> Column:
    """score, k, l and r of the cut that scores lowest; of equal ones, the first."""
    cuts = []
    for k in range(1, LONGEST):
        rest = F.coalesce(*[F.when(F.col("size") == k + n, F.col(f"right{n}")) for n in range(1, LONGEST)])
        score = F.call_function("div", _wide("a") * F.lit(SCALE).cast("decimal(7,0)"), _wide(f"left{k}") + _wide(rest))
        cut = F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"left{k}").alias("l"), rest.alias("r"))
        cuts.append(F.when(F.col("size") > k, cut))
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, contained_percent: int = 80) -> DataFrame:
    """The top phrases of each language: lang, rank, phrase, a, l, r, n and score.

    docs needs text and lang; NULL counts as an empty text and as the language und.
    Words stand between blanks; phrases don't reach over .,;:!? or line ends, and A-Z
    count as a-z. a counts a phrase, l and r its two parts at the cut with the lowest
    score, n all words of the language. score is SCALE * a / (l + r), rounded down. A
    phrase with fewer than min_count occurrences is left out, as is one that stands
    inside a longer phrase which is at least contained_percent as frequent.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("language")).where(F.octet_length("text") > 0)

    words = texts.mapInArrow(_count_words, "lang string, word string, w1 long, a long")
    words = scratch.save(words.groupBy("lang", "word", "w1").agg(F.sum("a").alias("a")))
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = scratch.save(words.where(F.col("a") >= min_count))

    def count(sizes: tuple[int, ...], parts: DataFrame, part_size: int) -> DataFrame:
        found = texts.select("text", "lang", "language").mapInArrow(
            _count_runs(sizes, part_size, _filter(parts, part_size)), ", ".join(f"{w} long" for w in (*WORDS, "a"))
        )
        return scratch.save(found.groupBy(*WORDS).agg(F.sum("a").alias("a")).where(F.col("a") >= min_count))

    pairs = count((2,), frequent, 1)
    longer = count((3, 4), pairs, 2)
    single = frequent.select("w1", *[F.lit(0).cast("long").alias(w) for w in WORDS[1:]], "a")
    phrase = F.filter(F.array(*WORDS), lambda w: w != 0)
    counts = single.union(pairs).union(longer).withColumn("size", F.size(phrase))
    backwards = tuple(f"v{i}" for i in range(1, LONGEST + 1))
    turned = counts.select("*", *[F.coalesce(F.get(F.reverse(phrase), F.lit(i)), F.lit(0)).alias(v) for i, v in enumerate(backwards)])

    left = scratch.save(_walk(counts, WORDS, "left").where("size > 1"))
    right = scratch.save(_walk(turned, backwards, "right").where("size > 1").drop(*backwards, "a", "size"))
    found = left.hint("merge").join(right, list(WORDS))
    # A phrase inside a much longer one also stands inside one of a single word more, which is no rarer.
    inside = F.greatest("left_longer", "right_longer")
    kept = F.coalesce(_wide(inside) * 100 < _wide("a") * contained_percent, F.lit(True))
    found = found.where(kept).select(*WORDS, "a", _score().alias("cut")).select(*WORDS, "a", "cut.*")

    # Only phrases that can reach the top get their words back; ties at its end all stay till then.
    language = frequent.select("w1", "lang")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    found = found.join(language, "w1").withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top)
    found = scratch.save(found)
    spelled = found.select(*WORDS, F.posexplode(phrase).alias("at", "number"))
    spelled = spelled.join(frequent.select(F.col("w1").alias("number"), "word"), "number")
    spelled = spelled.groupBy(*WORDS).agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    found = found.join(spelled, list(WORDS)).withColumn("phrase", F.array_join("spelled.word", " ")).join(totals, "lang")
    ranked = found.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
