"""Toxicity scores: gradient-boosted trees over a few dense features of a text, calibrated.

A lexicon of words and word beginnings is learnt from labelled texts: those that
occur in toxic ones far more often than chance allows. A text's features are how
densely lexicon words stand in it, how close to a second-person word, how many were
disguised by symbols or digits, and its rates of capitals, punctuation and disguised
words. Trees turn the features into a margin, and an isotonic fit on labelled texts
that the trees haven't seen turns the margin into a chance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.llm.tables import Scratch

# Labelled texts to learn from at most.
LABELLED = 12_000
# Evidence (a log-likelihood ratio) that a term must show; by chance, one term in a million does.
EVIDENCE = 25.0
_STARTS = (5, 6, 7, 8)
_REMEMBERED = 100_000

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros".split()
)
# Digits and signs that stand for letters in disguised words.
_DISGUISE = str.maketrans("013457@$!", "oieastasi")
FEATURES = (
    "density",
    "hits",
    "distinct",
    "strongest",
    "near_second_person",
    "disguised_hits",
    "disguised",
    "capitals",
    "capital_words",
    "punctuation",
    "exclamations",
)


def _letters(token: str) -> str:
    return "".join(c for c in token if c.isalpha())


def _terms(token: str) -> list[str]:
    """A word and its beginnings, the latter marked by a final dash."""
    return [token, *(token[:n] + "-" for n in _STARTS if len(token) >= n)]


class _Reader:
    """Turns texts into features with one lexicon; what a token adds is remembered."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.index: dict[str, int] = {}
        self.table = None

    def _weight(self, word: str) -> float:
        return max(map(self.lexicon.get, _terms(word), [0.0] * 5))

    def _row(self, token: str) -> tuple[float, ...]:
        core = token.strip(".,;:!?\"'()[]{}|<>")
        plain = _letters(token.lower())
        weight = self._weight(plain)
        disguised = bool(core) and not core.isalpha() and any(c.isalpha() for c in core) and "-" not in core
        shown = self._weight(_letters(core.lower().translate(_DISGUISE))) if disguised else 0.0
        letters = sum(map(str.isalpha, token))
        capitals = sum(map(str.isupper, token))
        return (
            max(weight, shown),
            max(weight, shown) > 0,
            plain in SECOND_PERSON,
            disguised and shown > 0,
            disguised,
            capitals,
            letters > 2 and capitals == letters,
            sum(not c.isalnum() for c in token),
            token.count("!"),
            letters,
        )

    def _learn(self, tokens: list[str]) -> None:
        """Add tokens that are not known yet; the table grows by doubling."""
        import numpy as np

        n = len(self.index)
        if self.table is None or n + len(tokens) > len(self.table):
            table = np.zeros((2 * (n + len(tokens)), 10), np.float32)
            if n:
                table[:n] = self.table[:n]
            self.table = table
        self.table[n : n + len(tokens)] = [self._row(t) for t in tokens]
        self.index.update(zip(tokens, range(n, n + len(tokens))))

    def features(self, texts: list[str | None]):
        import numpy as np

        if len(self.index) > _REMEMBERED:
            self.index, self.table = {}, None
        split = [(t or "").split() for t in texts]
        if new := list({w for tokens in split for w in tokens} - self.index.keys()):
            self._learn(new)
        out = np.zeros((len(texts), len(FEATURES)))
        for i, tokens in enumerate(split):
            if tokens:
                at = np.fromiter(map(self.index.__getitem__, tokens), np.int64, len(tokens))
                seen = self.table[at].astype(np.float64)
                n, total = len(tokens), seen.sum(0)
                hits, people = np.flatnonzero(seen[:, 1]), np.flatnonzero(seen[:, 2])
                near = 0
                if len(hits) and len(people):
                    right = np.searchsorted(people, hits)
                    gap = np.minimum(
                        np.abs(people[np.minimum(right, len(people) - 1)] - hits), np.abs(people[right - 1] - hits)
                    )
                    near = (gap <= 5).sum()
                out[i] = (
                    total[1] / n,
                    np.log1p(total[1]),
                    np.log1p(len(np.unique(at[hits]))),
                    seen[:, 0].max(),
                    near / n,
                    total[3] / n,
                    total[4] / n,
                    total[5] / max(1, total[9]),
                    total[6] / n,
                    total[7] / n,
                    total[8] / n,
                )
        return out


def _with_features(df: DataFrame, lexicon, columns: list[str]) -> DataFrame:
    """row, a struct of the given columns of df, and features, an array of doubles.

    A text that is among the columns travels once, within row.
    """
    shared = df.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches):
        import pyarrow as pa

        # A reader lives as long as its task, so what it remembers does not pile up in the worker.
        reader = _Reader(dict(shared.value))
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                texts = part.column("row").field("text") if carried else part.column("text")
                values = reader.features(texts.to_pylist())
                packed = pa.ListArray.from_arrays(
                    pa.array(range(0, values.size + 1, len(FEATURES)), pa.int32()), pa.array(values.ravel())
                )
                yield pa.RecordBatch.from_arrays([part.column("row"), packed], ["row", "features"])

    carried = "text" in columns
    read = df.select(F.struct(*[df[c] for c in columns]).alias("row"), *([] if carried else ["text"]))
    schema = T.StructType([read.schema["row"], T.StructField("features", T.ArrayType(T.DoubleType()))])
    return read.mapInArrow(run, schema).withColumn("features", array_to_vector("features"))


def _term_counts(batches):
    """For each term, how many toxic and how many clean texts of a batch have it."""
    from collections import Counter

    import pandas as pd

    for pdf in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(pdf["text"], pdf["toxic"]):
            words = {_letters(w) for w in (text or "").lower().split()}
            counts[toxic].update({t for w in words for t in _terms(w)})
        terms = list(counts[0] | counts[1])
        yield pd.DataFrame({"term": terms, "in_toxic": [counts[1][t] for t in terms], "in_clean": [counts[0][t] for t in terms]})


def _lexicon(learn: DataFrame, needed: float = EVIDENCE) -> tuple[tuple[str, float], ...]:
    """The terms that mark toxic texts with the needed evidence, and how much likelier they are there (log scale).

    The labelled texts are bounded in number, and so are the terms that enough of them share.
    """
    size = {r["toxic"]: r["count"] for r in learn.groupBy("toxic").count().collect()}
    share = size.get(1, 0) / max(1, sum(size.values()))
    if not 0 < share < 1:
        return ()
    counted = learn.select("text", "toxic").coalesce(8).mapInPandas(_term_counts, "term string, in_toxic long, in_clean long")
    counted = counted.groupBy("term").agg(F.sum("in_toxic").alias("a"), F.sum("in_clean").alias("b"))
    counted = counted.where("a > 0")  # a term that no toxic text has can't enter the lexicon
    n = F.col("a") + F.col("b")
    evidence = 2 * (F.col("a") * F.log(F.col("a") / (n * share)) + F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / (n * (1 - share)))).otherwise(0))
    weight = F.log((F.col("a") + 0.5) / (F.col("b") + 0.5) * ((1 - share) / share))
    kept = counted.where((weight > 1) & (evidence >= needed) & (F.length("term") > 2)).select("term", weight.alias("weight"))
    return tuple((r["term"], r["weight"]) for r in kept.orderBy("term").collect())


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer; without trees (only one label was seen) every text gets the same score."""

    lexicon: tuple[tuple[str, float], ...]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base: float

    def score(self, docs: DataFrame, columns: list[str]) -> DataFrame:
        """The given columns of docs (none named score) and score, the chance that the text is toxic.

        A NULL text is an empty one.
        """
        if self.trees is None:
            return docs.select(*columns, F.lit(self.base).alias("score"))
        found = self.trees.transform(_with_features(docs, self.lexicon, columns))
        found = found.withColumn("margin", vector_to_array("probability")[1])
        found = self.calibration.transform(found)
        # The margin keeps texts of one calibrated step in order.
        score = F.least(F.greatest(0.99 * F.col("chance") + 0.01 * F.col("margin"), F.lit(0.0)), F.lit(1.0))
        return found.select("row.*", score.alias("score"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> ToxicityModel:
    """Learn from docs (doc_id, text) and labels (doc_id, toxic 0 or 1).

    At most labelled texts are used: those of smallest hashed doc_id, so a rerun
    learns the same. Labels of other values, or NULL, are ignored.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)
    # Bounded by labelled rows of two numbers.
    learn = scratch.save(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").coalesce(8))
    counts = learn.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    base = (counts[1] or 0) / max(1, counts[0])
    if not 0 < base < 1:
        return ToxicityModel((), None, None, base)
    # A quarter of the texts is left for calibration.
    held = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(4)) == 0
    lexicon = _lexicon(learn.where(~held))
    ready = _with_features(learn, lexicon, ["doc_id", "toxic"])
    ready = scratch.save(ready.select("row.doc_id", F.col("row.toxic").cast("double").alias("label"), "features"))
    ready = ready.coalesce(2)
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=1, maxBins=64).fit(ready.where(~held))
    seen = trees.transform(ready.where(held)).withColumn("margin", vector_to_array("probability")[1])
    if seen.select("label").distinct().count() < 2:
        seen = trees.transform(ready).withColumn("margin", vector_to_array("probability")[1])
    calibration = IsotonicRegression(featuresCol="margin", predictionCol="chance").fit(seen.select("label", "margin"))
    return ToxicityModel(lexicon, trees, calibration, base)
