"""Vectors, urls and token files, compared with brute force over small tables made up for the tests."""

import os
import random

import numpy as np
import pytest

from tickloom.llm import near_vectors as search
from tickloom.llm.near_vectors import near_vectors
from tickloom.llm.token_shards import permuted, read_shard, write_token_shards
from tickloom.llm.url_rules import judge_urls
from tickloom.llm.vector_search import nearest_neighbours
from tickloom.llm.vectors import to_matrix

VECTORS = "vec_id long, embedding array<float>, component string, n_links int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    near = rng.normal(size=16)
    rows = [near + rng.normal(size=16) * 0.05 for _ in range(60)] + list(rng.normal(size=(300, 16)))
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    rows = [(i, v if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate([*rows, *odd])]
    return spark.createDataFrame([(*r, "x", 7) for r in rows], VECTORS)


def _cosines(vectors):
    rows = np.array([r.embedding for r in vectors.where("vec_id < 360").orderBy("vec_id").collect()], float)
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    return rows @ rows.T


def _expected(rows):
    """Each row's number of links and the smallest row reachable, by comparing all pairs."""
    rows = np.array(rows, float)
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    linked = rows @ rows.T >= 0.95
    np.fill_diagonal(linked, True)
    lowest = np.arange(len(rows))
    for _ in rows:
        lowest = np.array([lowest[near].min() for near in linked])
    return list(zip((linked.sum(1) - 1).tolist(), lowest.tolist()))


def test_links_and_components_match_brute_force(vectors):
    rows = [r.embedding for r in vectors.where("vec_id < 360").orderBy("vec_id").collect()]
    got = {r.vec_id: r for r in near_vectors(vectors).collect()}
    assert len(got) == 366 and [(got[i].n_links, got[i].component_id) for i in range(360)] == _expected(rows)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(360, 366))
    assert near_vectors(vectors.limit(0)).isEmpty()


def test_vectors_of_mixed_length_are_refused():
    import pyarrow as pa

    assert to_matrix(pa.array([[1, 2], [3, 4]])).tolist() == [[1, 2], [3, 4]] and len(to_matrix(pa.array([], pa.list_(pa.int64())))) == 0
    with pytest.raises(ValueError, match="length"):
        to_matrix(pa.array([[1.0, 2.0], [3.0, 4.0, 5.0, 6.0]]))


def _at_cosine(rng, vector, cosine):
    side = rng.normal(size=len(vector))
    side -= side @ vector * vector
    return cosine * vector + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side)


@pytest.mark.parametrize("spread", [0, 0.002])
def test_groups_of_copies_are_linked_with_each_other(spark, spread):
    rng = np.random.default_rng(3)
    one = rng.normal(size=16)
    one /= np.linalg.norm(one)
    rows = [v + rng.normal(size=16) * spread for v in (one, _at_cosine(rng, one, 0.96)) for _ in range(12)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = near_vectors(table).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(23, 0)} and sum(r.kept for r in got) == 1


def test_rounds_go_on_until_the_audit_passes(spark, monkeypatch):
    monkeypatch.setattr(search, "ROOM", 200)
    monkeypatch.setattr(search, "SEEDS", 1)
    rng = np.random.default_rng(4)
    ones = rng.normal(size=(300, 32))
    ones /= np.linalg.norm(ones, axis=1)[:, None]
    rows = [v for one in ones for v in (one, _at_cosine(rng, one, 0.951))]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    assert near_vectors(table).where("n_links = 1").count() >= 0.99 * len(rows)


def test_full_lists_reach_beyond_their_own_group(spark, monkeypatch):
    monkeypatch.setattr(search, "ROOM", 200)
    monkeypatch.setattr(search, "SEEDS", 1)
    rng = np.random.default_rng(5)
    one = rng.normal(size=16)
    one /= np.linalg.norm(one)
    # Two dense groups, each member with far more near neighbours than places, and strangers around them.
    rows = [v + rng.normal(size=16) * 0.001 for v in (one, _at_cosine(rng, one, 0.955)) for _ in range(100)]
    rows += list(rng.normal(size=(200, 16)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = sorted(near_vectors(table).collect())
    assert [(r.n_links, r.component_id) for r in got] == _expected(rows)


def test_search_finds_nearly_all_neighbours(vectors):
    near = _cosines(vectors)
    np.fill_diagonal(near, -2)
    got = nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0"), 5).collect()
    found = {(r.query_id, r.vec_id) for r in got}
    true = {(i, int(j)) for i in range(0, 360, 10) for j in np.argsort(-near[i])[:5]}
    assert len(got) == 180 and len(found & true) >= 0.9 * len(true)


def test_rules_decide_by_host_and_path(spark):
    urls = {
        "http://A.Example.org/es/x?q": ("example.org/es/", "block"),
        "https://example.org/en/12": ("example.org/en/1", "block"),
        "https://notexample.org/es/": ("org/", "allow"),
        "https://x.com/de": (None, "allow"),
        "x.com/de/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block")]
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    pages = spark.createDataFrame([(u, "own") for u in [*urls, None]], "url string, verdict string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == 8 and all((r.rule, r.verdict) == urls[r.url] for r in got)
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000])
def test_the_permutation_uses_every_slot_once(total):
    assert sorted(permuted(range(total), total, 5)) == list(range(total))


def test_token_files_hold_every_text(spark, tmp_dir):
    import base64

    import tiktoken

    from tickloom.llm.token_shards import PATTERN

    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rng = random.Random(1)
    texts = [None, "", *(" ".join(rng.choice(["red", "green", "blue"]) for _ in range(rng.randint(1, 90))) for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    index = write_token_shards(docs, ranks, f"{tmp_dir}/tokens", length=16, per_shard=10).collect()
    assert sorted(r.slot for r in index) == list(range(len(index)))
    shards = {}
    for r in spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(f"{tmp_dir}/tokens").collect():
        shards[int(r["shard"])] = read_shard(bytes(r["content"]), 16)
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(ranks, "rb"))}
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    held = {}
    for r in index:
        assert r.offset == r.slot % 10 * 33
        held[r.slot] = shards[r.shard][r.offset // 33]
    assert sum(map(len, shards.values())) == len(index)
    assert len(shards) == -(-len(index) // 10) and all(len(r) == 10 for i, r in shards.items() if i < len(shards) - 1)
    want = sorted(i for t in texts for i in encoding.encode_ordinary(t or ""))
    assert sorted(i for row in held.values() for i in row.tolist() if i != 50256) == want
    # A document that fills a sequence of its own lies there in order.
    for slot, (doc_id,) in ((r.slot, r.doc_ids) for r in index if len(r.doc_ids) == 1):
        ids = [*encoding.encode_ordinary(texts[doc_id] or ""), 50256]
        assert any(held[slot].tolist() == [*ids, *[50256] * 16][i : i + 16] for i in range(len(ids)))
