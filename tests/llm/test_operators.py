"""Corpus operators on small rows made up for the tests, against brute force, exact round trips and known labels."""

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyedflow.llm import archives, contamination, language_model, licenses, mixing, near_duplicates, neighbours, quality, samples, token_counts, toxicity
from keyedflow.llm.alignment import edits_in_band, edits_within

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "po", "ru") for b in ("da", "fi", "go", "hu", "je", "su", "ta", "vo")]


def prose(seed: int, size: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(size)]


def texts_table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def edit_distance(a, b, free):
    row = [0] * (len(b) + 1) if free else list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(row[j] + 1, now[-1] + 1, row[j - 1] + (x != y)))
        row = now
    return min(row) if free else row[-1]


def test_banded_alignment_equals_the_full_table():
    rng = random.Random(3)
    for _ in range(2000):
        a, b = ([rng.randrange(3) for _ in range(rng.randrange(n))] for n in (9, 12))
        most, free = rng.randrange(6), rng.random() < 0.5
        want = edit_distance(a, b, free)
        assert edits_within(np.array(a, int), np.array(b, int), most, free) == (want if want <= most else None)
        if not free:
            assert edits_in_band(np.array(a, int), np.array(b, int), most) == (want if want <= most else None)


def test_near_duplicates_form_classes_and_others_stay_alone(spark):
    base, other = prose(1, 120), prose(2, 120)
    near = [*base[:40], "changed", *base[41:90], *base[92:]]
    texts = [" ".join(x) for x in (base, near, other)] + [" ".join(base), None, "", "!?", " ".join(base[:60] + other[60:]), "short text", "short text"]
    docs = texts_table(spark, texts).withColumn("node", F.lit("taken"))
    found = near_duplicates.near_duplicate_classes(docs)
    assert found.columns == ["doc_id", "text", "node", "node_", "class"]
    group = {r["doc_id"]: bytes(r["class"]) for r in found.collect()}
    assert len(group) == len(texts)
    assert group[0] == group[1] == group[3] and group[4] == group[5] and group[8] == group[9]
    assert len({group[k] for k in (0, 2, 4, 6, 7, 8)}) == 6


def test_near_copies_meet_among_many_texts_with_the_same_passage(spark):
    passage, rest = prose(11, 60), prose(12, 60)
    # Every fourth word differs, so the copies have no run of five words in common outside the passage.
    copy = [f"{x}x" if k % 4 == 0 else x for k, x in enumerate(rest)]
    texts = [" ".join(passage + x) for x in (rest, copy, *(prose(k, 60) for k in range(100, 500)))]
    found = near_duplicates.near_duplicate_classes(texts_table(spark, texts)).collect()
    group = {r["doc_id"]: bytes(r["class"]) for r in found}
    assert group[0] == group[1] and len(set(group.values())) == len(texts) - 1


def test_word_bins_never_rule_out_texts_that_can_be_linked():
    rng = np.random.default_rng(5)
    linked = 0
    for _ in range(60):
        texts = []
        for _ in range(12):
            a = rng.integers(0, 6, rng.integers(20, 32)).astype(np.uint32)
            b = a.tolist()
            for _ in range(rng.integers(0, len(a) // 4 + 2)):
                at = rng.integers(0, len(b) + 1)
                b[at : at + rng.integers(0, 2)] = rng.integers(0, 6, rng.integers(0, 2)).tolist()
            texts += [a, np.array(b, np.uint32)]
        rows = pd.DataFrame({"id": range(24), "root": range(24), "words": [len(x) for x in texts], "bins": [near_duplicates.occupied_bins(x) for x in texts]})
        found = {(a, b) for part in near_duplicates.pairs_in_reach(rows, rows) for a, b in zip(part["a"], part["b"], strict=True)}
        want = {(a, b) for a in range(24) for b in range(24) if a != b and near_duplicates.alike(texts[a], texts[b])}
        assert want <= found
        linked += len(want)
    assert linked > 1000


def test_benchmark_passages_are_found_with_edits_and_nothing_else(spark):
    item = " ".join(prose(5, 25))
    edited = item.replace(" ", ",  ", 3).upper().replace("KA", "KO", 1)
    texts = [" ".join(prose(6, 300)) + "\n" + item + " end", "start " + edited, " ".join(prose(7, 400)), None, "", item[:40]]
    benchmark = spark.createDataFrame([(9, item), (None, None), (11, "too short")], "item_id long, text string")
    docs = texts_table(spark, texts)
    found = docs.withColumn("m", contamination.benchmark_matches(docs, benchmark)).collect()
    assert {r["doc_id"]: [m["item_id"] for m in r["m"]] for r in found} == {0: [9], 1: [9], 2: [], 3: [], 4: [], 5: []}


def test_license_finds_keep_the_longer_and_the_fixed_phrases(spark):
    texts = ["Free under the MIT\nLicense, and CC-BY-NC-SA 4.0!", "SPDX-License-Identifier: Apache-2.0", "admit licensees", None, "Apache License, Version 2.0. apache license version 2"]
    rows = {r["doc_id"]: r for r in licenses.license_finds(texts_table(spark, texts)).collect()}
    places = {k: [(x["first"], x["last"], x["label"]) for x in r["finds"] if x["always"]] for k, r in rows.items()}
    assert places == {0: [(1, 4, "mit"), (6, 8, "cc-by-nc")], 1: [], 2: [], 3: [], 4: [(0, 3, "apache-2"), (5, 8, "apache-2")]}
    assert {x["label"] for x in rows[0]["finds"]} == {"mit", "cc-by-nc", "cc-by-nc-sa"}
    assert [x["label"] for x in rows[1]["finds"]] == ["apache-2"] and rows[2]["finds"] == []
    assert [rows[k]["n_words"] for k in range(5)] == [12, 6, 2, 0, 9]


def test_license_phrases_are_found_between_underscores(spark):
    texts = ["_CC BY-NC_", "see __cc_by_nc__", "acc by nc", "écc by nc"]
    rows = licenses.license_finds(texts_table(spark, texts)).orderBy("doc_id").collect()
    assert [[x["first"] for x in r["finds"] if x["always"]] for r in rows] == [[0], [1], [], []]


def test_archives_give_back_every_payload_in_chunks(spark, tmp_path):
    big = "é" * 700_000
    pages = [(3, "http://a", "same"), (1, "http://b", "same"), (1, "http://b", "same"), (4, None, None), (5, "u", big), (None, "u", "x\r\n\r\nWARC/1.1\r\n")]
    table = spark.createDataFrame([(*p, i) for i, p in enumerate(pages)], "page_id long, url string, html string, row long")
    paths = archives.write_archives(table, F.col("row"), root=str(tmp_path / "out"))
    chunks = archives.read_archives(paths).collect()
    records = defaultdict(list)
    for c in sorted(chunks, key=lambda c: c["chunk_no"]):
        records[c["record_id"]].append(c)
    assert len(records) == len(pages)
    whole = {(r[-1]["page_id"], b"".join(bytes(c["data"]) for c in r)) for r in records.values() if r[-1]["record_type"] == "response"}
    assert whole == {(1, b"same"), (4, b""), (5, big.encode()), (None, pages[5][2].encode())}
    assert max(len(c["data"]) for c in chunks) <= archives.CHUNK and len(chunks) == len(pages) + 1
    revisits = [r[-1] for r in records.values() if r[-1]["record_type"] == "revisit"]
    assert [(r["refers_to"], r["payload_bytes"]) for r in revisits] == [(1, 4), (1, 4)]
    assert revisits[0]["payload_digest"] == base64.b32encode(hashlib.sha1(b"same").digest()).decode()


def test_mix_meets_targets_and_repeats_at_most_three_times(spark):
    rows = [(i, s, n) for i, (s, n) in enumerate([("a", 400)] * 50 + [("b", 100)] * 20 + [(None, 1000)] * 9 + [("c", 0)] + [("b", 100)])]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, source string, size long")
    found = mixing.mix_sources(docs, "size").collect()
    assert len(found) == len(rows) + 1 and all(0 <= r["taken"] <= 3 * r["size"] for r in found)
    total = sum(r["size"] for r in found)
    taken = Counter()
    for r in found:
        taken[r["source"]] += r["taken"]
    # Weights 1, 2, 3 and 1; b is capped at three times its 2,100 words, c has none, and the others share the rest evenly.
    want = {"a": (total - 6300) / 2, "b": 6300, "c": 0, None: (total - 6300) / 2}
    assert all(abs(taken[s] - w) <= 64 for s, w in want.items())
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs, "size").collect()))
    assert mixing.mix_sources(docs.limit(0), "size").count() == 0


def test_seats_go_to_the_highest_quotients(spark):
    votes = [53, 24, 23, 7, 7, 1, 0]
    parties = spark.createDataFrame([(1, i, v, 11) for i, v in enumerate(votes)], "g int, place int, votes long, seats long")
    won = {r["place"]: r["won"] for r in mixing.apportion(parties, ["g"], "votes", "seats", "won").collect()}
    quotients = sorted(((-v / (2 * k + 1), i) for i, v in enumerate(votes) for k in range(11) if v), key=lambda x: x)[:11]
    assert won == {i: sum(j == i for _, j in quotients) for i in range(len(votes))}


def test_a_toxicity_model_holds_only_words_that_it_learnt():
    # Made-up words; "blerk" marks the toxic texts.
    texts = [f"some plain words {'blerk' if k % 2 else 'here'}" for k in range(40)]
    model = toxicity.train(samples.Sample(texts, [k % 2 for k in range(40)], [None] * 40, 0.5))
    assert len(model.responses[0]) <= 11
    clean, toxic, unknown, empty = model.score(["plain here", "plain blerk", "never seen", None])
    assert clean < 0.5 < toxic and unknown == empty


@pytest.mark.parametrize(("module", "marks"), [(toxicity, ["blerk", "blerken"]), (quality, ["word!!", "### ###"])])
def test_classifiers_learn_marked_texts(module, marks):
    # Made-up marks stand for insults and junk.
    def text(i, marked):
        words = prose(i, 40)
        return " ".join(words[:20] + ([marks[i % 2]] if marked else []) + words[20:])

    labels = [i % 4 == 0 for i in range(400)]
    sample = samples.Sample([text(i, y) for i, y in enumerate(labels)], [int(y) for y in labels], ["xx"] * 400, 0.25)
    model = module.train(sample)
    scores = model.score([text(1000 + i, i % 2 == 0) for i in range(100)])
    assert ((scores >= 0.5) == [i % 2 == 0 for i in range(100)]).mean() > 0.95
    odd = model.score([None, "", " ", "word", "word " * 50_000])
    assert ((odd >= 0) & (odd <= 1)).all() and odd[0] == odd[1]
    alone = module.train(samples.Sample(["a b"] * 3, [1] * 3, [None] * 3, 1.0)).score(["a b", None])
    assert (alone > 0.99).all()


def coded(train, text, order):
    """log10 probability by the textbook rules: escape, shorten the context, exclude what was ruled out."""
    seen = defaultdict(Counter)
    for t in train:
        b = b"\0" * order + t + b"\0"
        for i in range(order, len(b)):
            for k in range(order + 1):
                seen[b[i - k : i]][b[i]] += 1
    total, b = 0.0, b"\0" * order + text + b"\0"
    for i in range(order, len(b)):
        out, p = set(), 1.0
        for k in range(order, -1, -1):
            rest = {s: n for s, n in seen.get(b[i - k : i], {}).items() if s not in out}
            if b[i] in rest:
                p *= rest[b[i]] / (sum(rest.values()) + len(rest))
                break
            if rest:
                p *= len(rest) / (sum(rest.values()) + len(rest))
            out |= set(rest)
        else:
            p /= 256 - len(out)
        total += math.log10(p)
    return total


@pytest.mark.parametrize("shared", [0, 40, 1 << 17])
def test_language_model_equals_textbook_rules(spark, monkeypatch, shared):
    # Whether a window or word travels to the tasks or is joined changes no score.
    monkeypatch.setattr(language_model, "SHARED_WINDOWS", shared)
    monkeypatch.setattr(language_model, "SHARED_WORDS", shared)
    monkeypatch.setattr(language_model, "PART_WINDOWS", 100)
    rng = random.Random(2)
    texts = ["".join(rng.choice("abCd é") for _ in range(rng.randrange(40))) for _ in range(30)] + [None, "", "zz zz"]
    docs = texts_table(spark, texts).withColumn("learn", F.col("doc_id") < 25)
    rows = {r["doc_id"]: r for r in language_model.text_probabilities(docs, F.col("learn")).collect()}
    words = [[*re.findall(r"\S+", (t or "").replace("C", "c")), None] for t in texts]
    counts = Counter(w for x in words[:25] for w in x)
    base = math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    for i, text in enumerate(texts):
        want = coded([t.encode() for t in texts[:25]], (text or "").encode(), language_model.ORDER)
        assert rows[i]["score"] == pytest.approx(want)
        assert rows[i]["base_score"] == pytest.approx(sum(math.log10(counts[w] + 0.5) - base for w in words[i]))
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(words[i]), sum(w in counts for w in words[i]))


def test_language_model_keeps_clashing_columns_and_takes_odd_tables(spark):
    docs = texts_table(spark, ["a b", None, "a b"]).withColumns({c: F.lit(7) for c in ("known", "row", "found", "score", "n_tokens", "_")})
    found = language_model.text_probabilities(docs, F.lit(True)).orderBy("doc_id").collect()
    assert all((r["known"], r["row"], r["found"], r["score"], r["n_tokens"], r["_"]) == (7,) * 6 for r in found)
    assert [r["n_tokens_"] for r in found] == [3, 1, 3] and found[0]["score_"] == found[2]["score_"] < found[1]["score_"]
    assert language_model.text_probabilities(docs.limit(0), F.lit(True)).count() == 0
    untaught = language_model.text_probabilities(docs, F.lit(None).cast("boolean")).orderBy("doc_id").collect()
    assert [r["score_"] for r in untaught] == pytest.approx([-math.log10(256) * n for n in (4, 1, 4)])


def test_mixing_keeps_clashing_columns(spark):
    rows = [(i, "ab"[i % 2], 10 + i) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    names = ("block", "blocks", "shards", "_place", "_quota", "_shard", "_length", "_name", "doc", "taken")
    plain = {r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs, "size").collect()}
    for r in mixing.mix_sources(docs.withColumns({c: F.lit(7) for c in names}), "size").collect():
        assert all(r[c] == 7 for c in names) and r["taken_"] == plain[r["doc_id"]]


def test_neighbours_reach_brute_force_and_skip_unusable_vectors(spark):
    rows = np.random.default_rng(4).normal(size=(600, 32))
    table = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    odd = [(700, None), (750, [0.0] * 32), (800, [float("nan")] * 32), (850, [1.0, None] * 16), (900, table[0][1])]
    vectors = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0")).orderBy("rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    ids, unit = np.append(np.arange(600), 900), np.vstack([rows, rows[:1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert sorted(found) == [*range(0, 600, 50), 900]
    hits = 0
    for query, near in found.items():
        cosines = unit @ unit[ids == query][0]
        cosines[ids == query] = -9
        hits += len({v for v, _ in near} & set(ids[np.argsort(-cosines)[:5]].tolist()))
        assert all(score == pytest.approx(cosines[ids == v][0], abs=1e-12) for v, score in near)
    assert hits >= 0.9 * 5 * len(found) and found[0][0][0] == 900


def test_search_may_begin_with_any_radius(monkeypatch):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    rows = np.repeat(centres, 25, axis=0) + rng.normal(size=(1000, 16)) * np.repeat([0, 0.01, 0.2, 1], 250)[:, None]
    index = neighbours.Block(np.arange(1000), rows)
    windows = index.windows(index.unit[::50])
    counted, count = [], index._collisions
    monkeypatch.setattr(index, "_collisions", lambda *window: counted.append(1) or count(*window))
    needed = set()
    for unit, places in zip(index.unit[::50], windows, strict=True):
        near, cosines, step = index.nearest(places, unit, 6)
        needed.add(step)
        for begin in range(len(neighbours.RADII)):
            again, same, end = index.nearest(places, unit, 6, begin)
            assert (again.tolist(), end) == (near.tolist(), step) and same == pytest.approx(cosines, abs=1e-12)
        counted.clear()
        index.nearest(places, unit, 6, step)
        # All directions are counted for the radius needed, and again only if a narrower one could have done.
        assert len(counted) <= 2
    assert len(needed) > 2


def test_vectors_of_each_length_are_searched_on_their_own(spark):
    rng = np.random.default_rng(2)
    table = [(k, rng.normal(size=3 if k < 4 else 8).tolist()) for k in range(40)]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in neighbours.nearest_neighbours(vectors, vectors.filter("vec_id in (0, 20)")).collect():
        found[r["query_id"]].add(r["vec_id"])
    assert found[0] == {1, 2, 3} and len(found[20]) == 5 and min(found[20]) >= 4
    assert neighbours.nearest_neighbours(vectors, vectors.limit(0)).isEmpty()


def test_token_counts_equal_greedy_matching(spark):
    vocabulary = {b"ab", b"abc", b"bcd", b" a", b"cdab", b"\xc3\xa9", *(bytes([b]) for b in range(256))}
    rng = random.Random(8)
    texts = ["".join(rng.choice("abcd é\n.") for _ in range(rng.randrange(60))) for _ in range(300)] + [None, "", "  ", "a  b"]
    docs = texts_table(spark, texts)

    def greedy(piece):
        data, at, count = piece.encode(), 0, 0
        while at < len(data):
            at += max(n for n in range(1, 5) if data[at : at + n] in vocabulary and at + n <= len(data))
            count += 1
        return count

    pieces = token_counts._PIECES
    got = {r["doc_id"]: r["n"] for r in docs.select("doc_id", token_counts.token_count(docs, vocabulary).alias("n")).collect()}
    assert got == {i: sum(map(greedy, pieces.findall(t or ""))) for i, t in enumerate(texts)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_vocabulary_file_is_read():
    words = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert token_counts.LongestMatch(words).text("the the") == 2
