"""Corpus operators on texts, compared with brute force over small tables made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

from tickloom.llm.bpe import encode_and_decode
from tickloom.llm.kd_shards import kd_shards
from tickloom.llm.mixture import mix_sources, share_budget, text_tokens
from tickloom.llm.near_texts import near_duplicates
from tickloom.llm.repeated_passages import without_repeats
from tickloom.llm.toxicity import _lexicon, fit_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, shard string, epoch string"


def _words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


def _texts():
    """Invented texts: copies, near copies, a shared passage, one very long text, and odd rows."""
    rng = random.Random(3)
    base = [_words(rng, 150) for _ in range(12)]
    near = [" ".join(w if rng.random() > 0.03 else "changed" for w in t.split()) for t in base[:6] for _ in range(3)]
    passage = _words(rng, 120)
    shared = [_words(rng, 40) + " " + passage + " " + _words(rng, 40) for _ in range(4)]
    odd = [None, "", "   \n ", "one", "ONE", "é" * 300, "a" * 900, "a b " * 300, _words(rng, 9000), None]
    return base + near + shared + base[:2] + odd


@pytest.fixture(scope="module")
def docs(spark):
    texts = _texts()
    ids = [None if i == 5 else i for i in range(len(texts))]
    rows = [(i, t, None if n % 9 == 0 else "en", "s", 1, "x", "y", "z") for n, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA)


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_match_brute_force(docs):
    rows = [(r.doc_id, _shingles(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = sorted((str(d), len(s), str(lowest[g]), d == lowest[g]) for (d, s), g in zip(rows, group))
    got = near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in got) == want


def test_passages_match_brute_force(docs):
    texts = [(r.text or "").encode() for r in docs.collect()]
    seen = {}
    for t in texts:
        for i in range(len(t) - 399):
            seen[t[i : i + 400]] = seen.get(t[i : i + 400], 0) + 1
    want = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 399):
            if seen[t[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        want.append(bytes(c for c, g in zip(t, gone) if not g))
    got = without_repeats(docs)
    assert "doc_id" in got.columns and sorted(bytes(r.kept) for r in got.collect()) == sorted(want)


def test_encoding_equals_the_tokenizer_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    more = docs.sparkSession.createDataFrame([(1, "It's <|endoftext|> ΣΑΣ 한국 😀😀 1234 ..."), (2, "aaaaaaaaaaa")], "doc_id long, text string")
    for r in encode_and_decode(docs.select("doc_id", "text").union(more), path).collect():
        ids = known.encode(r.text or "", add_special_tokens=False).ids
        assert bytes(r.ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert r.decoded == known.decode(ids, skip_special_tokens=False)


def test_shards_are_even_whole_and_gapless(docs):
    rows = kd_shards(docs.where(F.length("text") < 5000), shards=4).toPandas()
    assert len(rows) == docs.where(F.length("text") < 5000).count()
    size = rows.groupby("shard")["size"].sum()
    assert len(size) == 4 and size.max() - size.min() < 2500
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert (rows.groupby(["text_crc32", "size"])["shard"].nunique() == 1).all()


def _shared(spark, room, weights, budget):
    leaves = spark.createDataFrame([(list(k), n) for k, n in room.items()], "leaf array<string>, room long")
    return {tuple(r.leaf): r.part for r in share_budget(leaves, weights, budget, len(next(iter(room)))).collect()}


def test_a_shortage_stays_with_the_siblings(spark):
    room = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000}
    parts = _shared(spark, room, {}, 200)
    assert parts == pytest.approx({("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 100})
    parts = _shared(spark, {("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 1000}, {}, 200)
    assert parts == pytest.approx({("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 170})
    # What a leaf of weight 0 leaves unused goes to the other branch.
    parts = _shared(spark, {("a", "x"): 500, ("a", "y"): 10, ("b", "x"): 1000}, {("a", "x"): 0}, 200)
    assert parts == pytest.approx({("a", "y"): 10, ("b", "x"): 190})


def _poured(room, weights, budget, above=()):
    """The budget shared out in small steps: each goes to the open child that has least for its weight."""
    if above in room:
        return {above: budget}
    children = sorted({path[: len(above) + 1] for path in room if path[: len(above)] == above})
    most = {c: sum(n for path, n in room.items() if path[: len(c)] == c) for c in children}
    part = dict.fromkeys(children, 0)
    for _ in range(int(budget)):
        able = [c for c in children if part[c] < most[c]]
        if not able:
            break
        part[min(able, key=lambda c: part[c] / weights.get(c, 1))] += 1
    return {path: n for c in children for path, n in _poured(room, weights, part[c], c).items()}


def test_budgets_match_pouring_them_out_step_by_step(spark):
    rng = random.Random(6)
    room = {(a, b, c): rng.randint(1, 900) for a in "ab" for b in "cde" for c in "fgh" if rng.random() < 0.8}
    weights = {("a",): 3, ("a", "c"): 2, ("b", "d"): 5, ("b", "d", "f"): 4}
    for budget in (100, 2500, 10**5):
        want = _poured(room, weights, budget)
        got = _shared(spark, room, weights, budget)
        assert set(got) == set(want) and sum(got.values()) == pytest.approx(min(budget, sum(room.values())))
        assert all(abs(got[k] - want[k]) <= 3 for k in want)


def test_mixture_takes_each_leaf_up_to_its_budget(spark):
    rows = [(i, "word " * (5 + i % 7), "en" if i % 4 else "de", "s") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    total = docs.agg(F.sum(text_tokens())).first()[0]
    mixed = mix_sources(docs, {("prose", "de"): 1.0, ("prose", "en"): 2.0})
    held = {r["lang"]: r["n"] for r in mixed.groupBy("lang").agg(F.sum(text_tokens()).alias("n")).collect()}
    assert held["de"] == pytest.approx(total / 3, abs=15) and held["en"] == pytest.approx(2 * total / 3, abs=15)
    assert mixed.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    assert sorted(mixed.collect()) == sorted(mix_sources(docs, {("prose", "en"): 2.0}).collect())


def test_toxicity_holds_on_texts_it_has_not_seen(spark):
    # Made-up texts: every fifth insults somebody.
    rng = random.Random(5)
    rows = [(i, _words(rng, 40) + (" you utter nitwit blockhead" if i % 5 == 0 else " you"), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None, 0), (1000, "", None)], "doc_id long, text string, toxic int")
    labels = docs.where("doc_id < 400").select("doc_id", "toxic")
    scores = fit_toxicity(docs, labels).score(docs, ["doc_id", "toxic"])
    seen = scores.where("doc_id between 400 and 999").collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in seen)
    assert scores.where("score between 0 and 1").count() == 602


def test_the_lexicon_does_not_depend_on_where_rows_lie(spark):
    # Made-up texts: the toxic ones lie together, apart from the clean ones.
    toxic = [(f"the and nitwit{'' if i % 9 else ' that'}", 1) for i in range(200)]
    clean = [("the and that", 0)] * 600
    apart = [spark.createDataFrame(rows, "text string, toxic int").coalesce(1) for rows in (toxic, clean)]
    assert {t for t, _ in _lexicon(apart[0].union(apart[1]))} == {"nitwit", "nitwi-", "nitwit-"}


def test_repeats_of_over_fifty_words_are_cut(spark):
    rng = random.Random(8)
    short = " ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(51))
    few = " ".join("".join(rng.choice("abcdefgh") for _ in range(9)) for _ in range(20))
    ends = [(_words(rng, 60) + f" {i}", f"{i} " + _words(rng, 60)) for i in range(4)]
    texts = [f"{a} {passage} {b}" for (a, b), passage in zip(ends, (short, short, few, few))]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    for i in (0, 1):
        assert got[i].text == "".join(ends[i]) and got[i].n_chars == len(got[i].text)
    assert [got[i].text for i in (2, 3)] == texts[2:]


def test_short_repeats_side_by_side_stay(spark):
    rng = random.Random(11)
    one, other = _words(rng, 30), _words(rng, 30)
    texts = [f"{_words(rng, 60)} {one} {other} {_words(rng, 60)}", f"{one} {_words(rng, 60)}", f"{_words(rng, 60)} {other}"]
    letters = "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(250))
    texts += [letters + "甲", "乙" + letters]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert [got[i] for i in range(3)] == texts[:3]
    assert (got[3], got[4]) == ("甲", "乙")


def test_different_texts_of_one_id_stay_and_copies_without_id_go(spark):
    rng = random.Random(9)
    one, other, third = (_words(rng, 60) for _ in range(3))
    docs = spark.createDataFrame([(1, one), (1, other), (1, one), (None, third), (None, third)], "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text for r in left) == sorted([one, other, third])


def test_a_tree_can_have_many_leaves(spark):
    docs = spark.range(100_001).select(F.lit("word").alias("text"), F.lit("en").alias("lang"), F.col("id").alias("source"))
    assert mix_sources(docs, {}).count() == 100_001


@pytest.mark.parametrize("make", [near_duplicates, without_repeats, kd_shards, lambda d: mix_sources(d, {})])
def test_an_empty_table_gives_no_rows(spark, make):
    assert make(spark.createDataFrame([], SCHEMA)).count() == 0
