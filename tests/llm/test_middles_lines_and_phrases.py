"""Filling in the middle, common lines and collocations, compared with plain Python over texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickloom.llm import common_lines
from tickloom.llm.common_lines import LineIndex, without_common_lines
from tickloom.llm.fill_in_middle import exchange, rearrange, rearrange_text, restore, restore_text
from tickloom.llm.phrases import collocations

BLANKS = " \t\n\r\x0b\x0c"
SCHEMA = "doc_id long, text string, lang string, n long, kept string, rank string, copy string, w1 string, shard string"


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


def _texts():
    """Invented texts with common lines and phrases, one very long text, and odd ones."""
    rng = random.Random(4)
    words = ["tea", "Cup", "é", "of", "the", "river", "BANK", "ÄB", "한국", "old"]

    def line():
        return " ".join(rng.choice(words) for _ in range(rng.randint(1, 14)))

    shared = ["  A line of text that many documents have in common \t", "é" * 39, "é" * 40, "x" * 39, "x" * 40]
    made = []
    for i in range(60):
        parts = [line() for _ in range(rng.randint(1, 12))] + [s for s in shared if rng.random() < 0.3]
        rng.shuffle(parts)
        made.append("\n".join(parts) + rng.choice(["", "\n", ", kettle black. ", " pot calling the kettle black"]))
    odd = [None, "", "\n", " \n\t", shared[0].upper(), f"{shared[0]}\n{shared[0]}", "a <M> b", "a<P", ">b", "\n".join(shared * 400)]
    return made + odd + made[:3]


@pytest.fixture(scope="module")
def docs(spark):
    texts = _texts()
    rows = [(None if i == 7 else i, t, (None, "en", "de")[i % 3], 1, "k", "r", "c", "w", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9]], SCHEMA)


def test_blocks_change_places_and_back():
    buffer = bytearray(b"0abcXY9")
    exchange(buffer, 1, 4, 6)
    assert buffer == b"0XYabc9"
    exchange(buffer, 1, 3, 6)
    assert buffer == b"0abcXY9"


@pytest.mark.parametrize("form, output", [("psm", b"<P>ab<S>ef<M>cd"), ("spm", b"<S>ef<P>ab<M>cd")])
def test_a_text_is_rearranged_and_restored(form, output):
    assert rearrange_text(b"abcdef", 2, 4, form) == output and restore_text(output, form) == b"abcdef"
    for first, last in ((0, 0), (0, 6), (6, 6), (3, 3)):
        assert restore_text(rearrange_text(b"abcdef", first, last, form), form) == b"abcdef"


def test_every_text_comes_back_and_cuts_fall_between_units(docs):
    found = restore(rearrange(docs, plain_percent=20, spm_percent=50)).collect()
    assert sorted(r.text or "" for r in found) == sorted(t or "" for t in [r.text for r in docs.collect()])
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = r.text or ""
        assert r.restored == text and r.n == len(re.findall(r"[A-Za-z]+|[^A-Za-z]", text)) and r.kept == "k"
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None and r.middle_chars is None
            continue
        prefix, middle = text[: r.prefix_chars], text[r.prefix_chars : r.prefix_chars + r.middle_chars]
        suffix = text[len(prefix) + len(middle) :]
        ordered = f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
        assert r.output == ordered
        for a, b in ((prefix, middle + suffix), (prefix + middle, suffix)):
            assert not re.fullmatch("[A-Za-z]{2}", a[-1:] + b[:1])


def test_the_index_finds_its_lines_and_no_others():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 1 << 63, (2, 20_000), np.uint64)
    a[:50] = a[0]  # some digests share a half
    index = LineIndex.build(a, b, np.arange(len(a)), np.arange(len(a)) * 2)
    index = LineIndex.from_row(*index.to_row())
    slot = index.find(a, b)
    assert sorted(slot) == list(range(len(a))) and (index.documents[slot] * 2 == index.last[slot]).all()
    assert (index.documents[slot] == np.arange(len(a))).all()
    assert (index.find(b, a) == -1).all()


@pytest.mark.parametrize("shard, asked", [(100_000, 50_000), (2, 30)])
def test_common_lines_match_brute_force(docs, monkeypatch, shard, asked):
    monkeypatch.setattr(common_lines, "SHARD", shard)
    monkeypatch.setattr(common_lines, "ASKED", asked)
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    ids = [-1 if i is None else i for i, _ in rows]
    held = defaultdict(list)
    for i, (_, text) in zip(ids, rows):
        for key in {k for x in text.split("\n") if len(k := _lower(x.strip(BLANKS))) >= 40}:
            held[key].append(i)
    want = []
    for i, (doc, text) in zip(ids, rows):
        lines = text.split("\n")
        keys = [_lower(x.strip(BLANKS)) for x in lines]
        kept = [x for x, k in zip(lines, keys) if len(held.get(k, ())) < 5 or max(held[k]) == i]
        want.append((str(doc), len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = without_common_lines(docs).collect()
    assert sum(n for _, _, n, _ in want) > 500
    assert sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.kept) for r in got) == sorted(want)


def _phrases(rows, least, top):
    """The strongest phrases by counting every run of words."""
    count, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", _lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                count[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, c in count.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {
            q[i:j] for q, b in often.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
            if j - i < len(q) and 100 * b >= 80 * c[q[i:j]]
        }
        found = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        for i, (score, a, p, left, right) in enumerate(sorted(found)[:top]):
            out.append((lang, i + 1, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least, top", [(3, 2000), (2, 25)])
def test_phrases_match_brute_force(docs, least, top):
    want = _phrases([(r.text, r.lang) for r in docs.collect()], least, top)
    assert len(want) >= 3 * 20
    assert sorted(map(tuple, collocations(docs, min_count=least, top=top).collect())) == want


@pytest.mark.parametrize("make", [lambda d: restore(rearrange(d)), without_common_lines, collocations])
def test_an_empty_table_gives_no_rows(spark, make):
    assert make(spark.createDataFrame([], SCHEMA)).count() == 0
