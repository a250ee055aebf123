"""Near-duplicate classes against a comparison of all pairs; all texts are made up here."""

import random

import numpy as np
import pytest

from keyedflow.llm import near_duplicates
from keyedflow.llm.near_duplicates import alike, connected


def classes(nodes, links):
    root = {x: x for x in nodes}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {x: top(x) for x in nodes}


@pytest.mark.parametrize("task_links", [7, 1 << 19])
def test_components_of_chains_stars_and_random_links(spark, task_links):
    rng = random.Random(task_links)
    links = [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(501, 540)] + [(1000, 1000)]
    links += [(rng.randrange(2000, 2060), rng.randrange(2000, 2060)) for _ in range(45)]
    rng.shuffle(links)
    found = connected(spark.createDataFrame(links, "a long, b long").repartition(9), task_links)
    want = classes({x for link in links for x in link}, links)
    assert sorted((r["node"], r["root"]) for r in found.collect()) == sorted(want.items())


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = []
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.randrange(30, 120))]
        texts.append(base)
        for _ in range(rng.randrange(5)):
            # A copy with one passage rewritten: well above the least similarity, or clearly below it.
            size = int(len(base) * rng.choice([0.05, 0.1, 0.4]))
            at = rng.randrange(len(base) - size)
            texts.append(base[:at] + [rng.choice(vocabulary) for _ in range(size)] + base[at + size :])
    ids = {w: k for k, w in enumerate(vocabulary)}
    codes = [np.array([ids[w] for w in text], np.uint32) for text in texts]
    links = [(a, b) for a in range(len(codes)) for b in range(a) if alike(codes[a], codes[b])]
    want = classes(range(len(texts)), links)

    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: bytes(r["class"]) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert len(links) > 20
    assert all((found[a] == found[b]) == (want[a] == want[b]) for a in want for b in want)


def test_blocks_of_a_large_bucket_meet_each_other(spark):
    rng = random.Random(8)
    base = [[rng.randrange(500) for _ in range(40)] for _ in range(30)]
    texts = [np.array(x, np.uint32) for x in base] + [np.array([999, *x[1:]], np.uint32) for x in base]
    codes = spark.createDataFrame([(k, x.tobytes()) for k, x in enumerate(texts)], "id long, codes binary")
    rows = spark.createDataFrame([(k, k, bucket) for bucket in (1, 2) for k in range(60)], "id long, root long, bucket long")
    for size in (7, 4096):
        found = sorted((r["a"], r["root"], r["b"], r["other"]) for r in near_duplicates._open_pairs(rows, codes, size).collect())
        assert found == [(k, k, k + 30, k + 30) for k in range(30)]


def test_a_large_bucket_returns_no_more_links_than_join_its_classes(spark):
    # Each text differs from any other in one word of 40.
    texts = [np.array([1000 + k, *range(39)], np.uint32) for k in range(60)]
    codes = spark.createDataFrame([(k, x.tobytes()) for k, x in enumerate(texts)], "id long, codes binary")
    rows = spark.createDataFrame([(k, k, bucket) for bucket in (1, 2, 3) for k in range(60)], "id long, root long, bucket long")
    found = near_duplicates._open_pairs(rows, codes).collect()
    assert 59 <= len(found) <= 3 * 59
    assert set(classes(range(60), [(r["a"], r["b"]) for r in found]).values()) == {0}
