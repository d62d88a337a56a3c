"""Document operators against brute-force versions, on small made-up texts."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from changeloom.llm import near_duplicates as near_duplicates_module
from changeloom.llm.benchmark_overlap import benchmark_overlap, drop_contaminated
from changeloom.llm.components import connected_components
from changeloom.llm.near_duplicates import drop_near_duplicates, near_duplicates, paired_documents
from changeloom.llm.packing import pack, pack_documents
from changeloom.llm.repeated_passages import chunk_ends, drop_repeated_passages, repeated_passages
from changeloom.llm.shards import equal_shards, hilbert_index
from changeloom.llm.token_counts import TokenCounter, UnigramVocabulary, count_tokens
from changeloom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, digest string"


def words(rng, n, size=3000):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def table(spark, texts, first=0):
    """Documents with an extra column whose name the operators use inside."""
    return spark.createDataFrame([(i + first, t, "en", "x") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \t\n ", "one", "One  TWO", "é" * 40, "a" * 30000, "x \x00 y <|endoftext|> \U0001f600"]


def linked_groups(texts, percent=85):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({i: i + 32 for i in range(65, 91)}))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return sets, group


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    texts = list(ODD)
    for _ in range(12):
        base = words(rng, rng.choice([4, 8, 60, 200]))
        texts += [" ".join(base)] * 3
        for _ in range(6):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy).upper())
    sets, group = linked_groups(texts)
    rows = {r.doc_id: r for r in near_duplicates(table(spark, texts)).collect()}
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [rows[i].component_id for i in range(len(texts))] == group
    kept = drop_near_duplicates(table(spark, texts))
    assert kept.columns == ["doc_id", "text", "lang", "digest"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


@pytest.mark.parametrize("block_rows", [near_duplicates_module.BLOCK_ROWS, 40])
def test_pairs_in_a_template_family_are_linked(spark, monkeypatch, block_rows):
    """Each pair shares more with its partner than the template that all of them share."""
    monkeypatch.setattr(near_duplicates_module, "BLOCK_ROWS", block_rows)
    rng = random.Random(6)
    template, texts = words(rng, 600), []
    for k in range(150):
        own = [f"p{k}x{i}" for i in range(11)]
        texts += [" ".join([*template, *own, *(f"q{k}x{i}x{side}" for i in range(50))]) for side in range(2)]
    sets, group = linked_groups(texts)
    assert len(set(group)) == 150
    assert [r.component_id for r in near_duplicates(table(spark, texts)).orderBy("doc_id").collect()] == group


def test_near_duplicates_of_repeated_rows_and_no_rows(spark):
    twice = table(spark, ["a b c d e f", "a b c d e f"]).union(table(spark, ["a b c d e f"]))
    assert [r.doc_id for r in drop_near_duplicates(twice).collect()] == [0]
    unnamed = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert drop_near_duplicates(unnamed).count() == 2
    assert near_duplicates(table(spark, []).limit(0)).count() == 0


def test_only_paired_documents_are_compared(spark):
    pairs = spark.createDataFrame([(1, 4), (4, 7)], "a long, b long")
    assert sorted(r.doc_id for r in paired_documents(table(spark, ["x"] * 9), pairs).collect()) == [1, 4, 7]


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(100, 140)] + [(7, 5), (5, 7)], "a long, b long")
    found = dict(map(tuple, connected_components(chain).collect()))
    assert found == {**{i: 100 for i in range(100, 141)}, 5: 5, 7: 5}


def test_repeated_passage_is_found_after_an_insertion(spark):
    rng = random.Random(2)
    passage = " ".join(words(rng, 60))
    texts = [*ODD, *(" ".join(words(rng, 80) + ["é", passage] + words(rng, k)) for k in range(20, 60)),
             *(" ".join(words(rng, 150)) for _ in range(20))]
    first = len(ODD)
    found = repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id for r in found} == set(range(first + 1, first + 40))
    assert all(r.first_ids == [first] and texts[r.doc_id][r.start:].startswith(r.passage) for r in found)
    left = {r.doc_id: r for r in drop_repeated_passages(table(spark, texts)).collect()}
    assert left[0].text is None and left[first].text == texts[first] and left[first].digest == "x"
    assert all(len(texts[i]) - len(left[i].text) >= 100 for i in range(first + 1, first + 40))
    assert all(left[i].text == texts[i] for i in [*range(1, first), *range(first + 40, len(texts))])


def test_phrases_of_unrelated_documents_are_no_passage(spark):
    """Each chunk of the text is in an earlier document, but never two of them in one."""
    rng = random.Random(52)
    text = " ".join(words(rng, 50))
    ends = [0, *chunk_ends(text.encode())]
    phrases = [text[max(0, a - 40):b + 24] for a, b in zip(ends, ends[1:])]
    texts = [*(" ".join([*words(rng, 40), p, *words(rng, 40)]) for p in phrases), text, text]
    found = repeated_passages(table(spark, texts)).collect()
    assert [(r.doc_id, r.first_ids, r.passage) for r in found] == [(len(phrases) + 1, [len(phrases)], text)]


def test_chunks_do_not_depend_on_earlier_text():
    text = " ".join(words(random.Random(3), 400)).encode()
    moved = {e - 7 for e in chunk_ends(b"before " + text)}
    assert len(set(chunk_ends(text)) - moved) <= 2


def test_benchmark_overlap_matches_plain_search(spark):
    rng = random.Random(4)
    items = [" ".join(words(rng, n, 40)) for n in (3, 10, 12, 25, 25)] + ["Of", None, "", "!!"]
    texts = [*ODD, "of course", "offer of"]
    for _ in range(60):
        item = items[rng.randrange(5)].upper().split()
        cut = rng.randrange(len(item))
        texts.append("; ".join(words(rng, 30, 40) + item[cut:] + item[:cut] + words(rng, rng.randrange(90), 40)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: r for r in benchmark_overlap(table(spark, texts), benchmark).collect()}

    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({i: i + 32 for i in range(65, 91)}))

    windows = defaultdict(set)
    for i, t in enumerate(items):
        w = split(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(str(i))
    clean = []
    for i, t in enumerate(texts):
        w, hit, ids = split(t), set(), set()
        for window, names in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    ids |= names
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(w), len(hit), sorted(ids)), t
        clean += [i] if not hit else []
    assert sorted(r.doc_id for r in drop_contaminated(table(spark, texts), benchmark).collect()) == clean


def test_benchmark_blocks_are_searched_one_by_one(spark, monkeypatch):
    rng = random.Random(11)
    items = [" ".join(words(rng, 14)) for _ in range(6)]
    texts = [*ODD, *(" ".join([*words(rng, 9), a, b[:-8]]) for a in items for b in items)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    whole = sorted(benchmark_overlap(table(spark, texts), benchmark).collect())
    monkeypatch.setattr("changeloom.llm.benchmark_overlap.BLOCK_BYTES", 150)
    found = benchmark_overlap(table(spark, texts), benchmark)
    assert sorted(found.collect()) == whole and max(r.n_hit for r in whole) > 20
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 2


def test_packing_places_every_token_once(spark):
    rng = random.Random(5)
    texts = [*ODD, *(" ".join(words(rng, rng.randrange(900))) + "  \n x" for _ in range(60))]
    texts += [" " * 2_000_000 + "<|endoftext|>x" + "\t" * 1_500_000, "a" * 2_000_000, "b" + " \u3000" * 700_000 + " c<|endoftext|>"]
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(table(spark, texts).coalesce(1), f"{TOKENIZERS}/byte_bpe_50k.tiktoken").collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        found = b"".join(bytes(r.ids) for r in sorted(pieces[i], key=lambda r: r.start))
        assert found == np.array(ids, dtype="<u4").tobytes() and pieces[i][0].doc_tokens == len(ids)
    filled = []
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        filled.append(at)
    assert sorted(filled)[1:] == [2048] * (len(filled) - 1)


def test_packing_balances_cost():
    placed, n = pack([2048, 1024, 1024, 512, 512, 512, 512], 2048)
    assert n == 3 and all(start == 0 for _, start, _, _ in placed)


def test_shards_are_even_and_follow_the_curve(spark):
    rows = spark.createDataFrame([(i, rnd % 5, f"src{rnd % 7}" if i % 9 else None) for i, rnd in
                                  ((i, random.Random(i).randrange(999)) for i in range(501))],
                                 "doc_id long, size long, source string")
    placed = equal_shards(rows, ["size", "source"], 4, ["doc_id"]).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert len(placed) == 501 and {len(s) for s in slots.values()} == {125, 126}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    in_order = [r.curve for r in sorted(placed, key=lambda r: (r.shard, r.slot))]
    assert in_order == sorted(in_order)
    assert equal_shards(rows.limit(0), ["size", "source"], 4, ["doc_id"]).count() == 0


def test_hilbert_neighbours_differ_by_one_step():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    walk = cells[np.argsort(hilbert_index(cells, 3))]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("fallback", [True, False])
def test_unigram_counts_match_a_tokenizer(fallback):
    rng = random.Random(6)
    letters = "abcdé▁"
    pieces = {"".join(rng.choice(letters[:4]) for _ in range(rng.randint(1, 4))) for _ in range(60)} - {"d"}
    pieces |= {"▁" + p for p in list(pieces)[:20]} | {"▁", "▁▁"}
    scored = [(p, -float(rng.randint(1, 9))) for p in sorted(pieces)]
    lowest = min(s for _, s in scored)
    extra = [("<unk>", lowest), *((f"<0x{b:02X}>", lowest) for b in range(256 if fallback else 0))]
    tokenizer = Tokenizer(models.Unigram([*extra, *scored], 0, fallback))
    counter = TokenCounter(UnigramVocabulary(scored, fallback))
    for _ in range(400):
        text = "".join(rng.choice("aabbccddé  ") for _ in range(rng.randint(1, 40)))
        expected = tokenizer.encode("▁" + text.replace(" ", "▁"), add_special_tokens=False).ids
        assert counter.count(text) == len(expected), text


def test_token_counts_of_odd_texts(spark):
    vocabulary = UnigramVocabulary.from_file(f"{TOKENIZERS}/piece_bpe_32k.model")
    counts = {r.doc_id: r.n_tokens for r in count_tokens(table(spark, ODD), vocabulary).collect()}
    assert len(counts) == len(ODD) and counts[0] == counts[1] == 0 and min(counts[i] for i in range(2, len(ODD))) > 0


def test_toxicity_on_held_out_documents(spark):
    """The insults are invented words; only the labels say that they are toxic."""
    rng = random.Random(7)
    bad = ["grobnik", "vlurtig", "schnorbel"]
    texts, toxic = [], []
    for i in range(900):
        text = words(rng, 60, 500)
        toxic.append(int(i % 3 == 0))
        if toxic[-1]:
            for _ in range(3):
                text[rng.randrange(60)] = rng.choice(bad)
        texts.append(" ".join(text))
    documents = table(spark, [*texts, *ODD]).withColumnRenamed("lang", "toxicity")
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i < 600] + [(600, None), (None, 1)],
                                   "doc_id long, toxic int")
    model = fit_toxicity(documents, labels)
    scores = {r.doc_id: r.toxicity for r in score_toxicity(documents, model).collect()}
    right = [(scores[i] >= 0.5) == bool(toxic[i]) for i in range(600, 900)]
    assert sum(right) / len(right) > 0.97
    assert all(0 <= s <= 1 for s in scores.values()) and scores[900] == scores[901] < 0.5
    kept = drop_toxic(documents, model)
    assert kept.columns == documents.columns and kept.filter("toxicity = 'en'").count() == kept.count()
    empty = fit_toxicity(documents, labels.limit(0))
    assert drop_toxic(documents, empty).count() == documents.count()


def test_checksums_used_by_the_jobs(spark):
    from pyspark.sql import functions as F
    row = spark.range(1).select(F.crc32(F.lit("é").cast("binary")), F.sha2(F.lit("1,2").cast("binary"), 256)).first()
    assert tuple(row) == (zlib.crc32("é".encode()), hashlib.sha256(b"1,2").hexdigest())
