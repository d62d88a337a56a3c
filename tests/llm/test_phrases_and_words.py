"""Phrases, spelling variants and linked vectors against brute-force versions, on
small made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from changeloom.llm import collocations, spelling_variants, vector_duplicates
from changeloom.llm.collocations import scored_phrases
from changeloom.llm.vector_duplicates import CoverTree, linked_vectors, traverse

LOWER = {i: i + 32 for i in range(65, 91)}


def phrases_by_hand(rows, longest=3, least=10, covered=50, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        wanted = {p: a for p, a in f.items() if " " in p and a >= least}
        listed = []
        for p, a in wanted.items():
            if any(100 * b >= covered * a and f" {p} " in f" {q} " for q, b in wanted.items() if q.count(" ") > p.count(" ")):
                continue
            w, cuts = p.split(" "), []
            for k in range(1, len(w)):
                l, r = f[" ".join(w[:k])], f[" ".join(w[k:])]
                cuts.append((1000000 * a * a // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            listed.append((-score, -a, p.encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(listed)[:top])]
    return sorted(out)


@pytest.mark.parametrize("group_words", [collocations.GROUP_WORDS, 300])
def test_phrases_match_counting_by_hand(spark, monkeypatch, group_words):
    """Also with groups so small that frequent words are split over several."""
    monkeypatch.setattr(collocations, "GROUP_WORDS", group_words)
    monkeypatch.setattr(collocations, "STRETCH", 4000)
    rng, rows = random.Random(3), []
    for i in range(300):
        words = [rng.choice(["the", "New", "YORK", "é", "of", "\x00", "x y", f"w{rng.randrange(9)}"]) for _ in range(60)]
        words[10:13] = ["once", "upon", "atime"]
        rows.append((i, "".join(w + rng.choice([" ", " ", "\t", "  ", ", ", "\n"]) for w in words), rng.choice(["en", "fr", None]), "x"))
    rows += [(900, None, "en", "x"), (901, "", "de", "x"), (902, " .,;\n", "de", "x"), (903, "solo", "it", "x")] + [rows[0]] * 3
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string")
    found = collocations.collocations(documents)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == phrases_by_hand(rows)
    assert sorted(map(tuple, collocations.collocations(documents, 4, 12, 80, 5).collect())) == phrases_by_hand(rows, 4, 12, 80, 5)
    assert collocations.collocations(documents.limit(0)).count() == 0


def test_phrase_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3_037_000_499_123, 3_037_000_500_001, 9_037_000_500_007
    counts = spark.createDataFrame([("en", "x y", a), ("en", "x", l), ("en", "y", r)], "lang string, phrase string, n long")
    assert [tuple(x) for x in scored_phrases(counts).collect()] == [("en", "x y", a, l, r, 1000000 * a * a // (l * r))]


def variants_by_hand(texts, shortest=7, least=2, times=10):
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)) if len(w) >= shortest)
    n = {w: k for w, k in n.items() if k >= least}
    near = {w: [v for v in n if v != w and one_edit(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if n[v] >= times * n[w]}
    out = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return sorted(out)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants_match_all_pairs(spark):
    rng, texts = random.Random(4), []
    words = ["aaaaaaaa", "aaaaaaaaa", "balloon", "ballooon", "étrangère", "etrangère", "ab×÷abab", "mississippi"]
    for word in words:
        for k in range(12):
            edited, at = list(word), rng.randrange(len(word))
            edited[at:at + rng.randrange(2)] = rng.choice(["", "a", "b", "é", "ss"])
            texts += ["".join(edited) + "-" + word.upper()] * rng.choice([1, 2, 3, 30])
    texts += ["chainedwords "] * 2 + ["chainedword "] * 20 + ["chainedwor "] * 200 + ["chaindwor "] * 2000
    texts += [None, "", "short words", "x" * 5000, "x" * 5000, "$$$$$$$$ $$$$$$$$"]
    rng.shuffle(texts)
    documents = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = spelling_variants.spelling_variants(documents)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = variants_by_hand(texts)
    assert sorted(map(tuple, found.collect())) == expected
    assert ("chainedwords", "chainedword", "chaindwor", 2, 1, 20) in expected
    assert spelling_variants.spelling_variants(documents.limit(0)).count() == 0


def made_vectors(rng, n, dims=24):
    """Random vectors, dense groups of near copies, and groups around the threshold."""
    data = rng.standard_normal((n, dims))
    data[:n // 4] = data[0] + 0.15 * rng.standard_normal((n // 4, dims))
    data[n // 4:n // 2] = data[n // 2] + 0.27 * rng.standard_normal((n // 4, dims))
    data[-20:] = data[-1] * rng.uniform(0.1, 9, (20, 1))  # one direction, many lengths
    return data[rng.permutation(n)]


def links_by_hand(data, cosine=0.93):
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    low = np.arange(len(data))
    while True:
        new = np.minimum(low, np.where(near, low[None, :], len(data)).min(axis=1))
        if (new == low).all():
            return near.sum(axis=1), low
        low = new


def test_cover_trees_find_every_link():
    rng = np.random.default_rng(2)
    data = made_vectors(rng, 1200)
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    tree = CoverTree(unit)
    assert sorted(tree.order) == list(range(1200))
    for first, end, radius, children in zip(tree.first, tree.end, tree.radius, tree.children):
        assert np.linalg.norm(tree.vectors[first:end] - tree.vectors[first], axis=1).max() <= radius + 1e-6
        if children is not None:
            assert tree.first[children[0]] == first and tree.end[children[-1]] == end
    expected, low = links_by_hand(data)
    counts, first = traverse([tree], [np.ones(1200, dtype=np.int64)], 0.93)
    assert (counts == expected[tree.order]).all()
    assert len(set(zip(first, low[tree.order]))) == len(set(low))
    halves = [CoverTree(unit[:500]), CoverTree(unit[500:])]
    counts, _ = traverse(halves, [np.ones(500, dtype=np.int64), np.ones(700, dtype=np.int64)], 0.93)
    across = unit[:500] @ unit[500:].T >= 0.93
    assert (counts == np.concatenate([across.sum(axis=1)[halves[0].order], across.sum(axis=0)[halves[1].order]])).all()


@pytest.mark.parametrize("block_rows", [vector_duplicates.BLOCK_ROWS, 150])
def test_linked_vectors_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(5)
    data = made_vectors(rng, 900)
    data[100:400] = data[100]  # one vector on a third of the rows
    labels = ["big" if i % 3 else "small" for i in range(900)]
    rows = [(i, [float(x) for x in v], k) for i, (v, k) in enumerate(zip(data, labels))]
    odd = [(2000, None, "big"), (2001, [0.0] * 24, "big"), (2002, [float("nan")] + [1.0] * 23, "big"), (2003, [None, 1.0], "big"),
           (2004, [1.0] * 3, "big"), (2005, [float("inf")], "big"), (2006, rows[1][1], None), (2007, [], "big"), (None, rows[1][1], "big")]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, label string, n_links int")
    found = {r.vec_id: tuple(r)[1:] for r in linked_vectors(vectors).collect()}
    for label in ("big", "small"):
        ids = np.array([i for i, k in enumerate(labels) if k == label])
        counts, low = links_by_hand(data[ids])
        assert [found[i] for i in ids.tolist()] == [
            (n, c, c == i) for i, n, c in zip(ids.tolist(), counts.tolist(), ids[low].tolist())]
    assert all(found[i] == (0, i, True) for i in range(2000, 2008)) and found[None] == (0, None, True)
    twice = spark.createDataFrame([(7, [1.0, 2.0], "a")] * 2, "vec_id long, embedding array<double>, label string")
    assert [tuple(r) for r in linked_vectors(twice).collect()] == [(7, 1, 7, True)] * 2
    assert linked_vectors(vectors.limit(0)).count() == 0
