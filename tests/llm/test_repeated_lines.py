"""Repeated lines against a plain count in Python; all rows are made up here."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from keyedflow.llm import queries, repeated_lines
from keyedflow.llm.repeated_lines import PerfectHash, drop_repeated_lines

SPACE = " \t\n\x0b\x0c\r"


def plain(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(rows, characters, documents):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(plain(line)) >= characters:
                holders[plain(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[plain(x)]) < documents or max(holders[plain(x)]) == doc]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def made_up_rows(seed):
    rng = random.Random(seed)
    lines = [f"line {k} " + "wörd " * rng.randrange(3, 12) for k in range(12)]
    rows = [(k, "\n".join(rng.choice(["", " \t", "\r", "x"]) + rng.choice([str.upper, str])(rng.choice(lines)) + rng.choice(SPACE[:2]) for _ in range(rng.randrange(1, 9)))) for k in range(60)]
    return rows + [(60, None), (61, ""), (62, "\n\n"), (63, lines[0] + "\n" + lines[0]), (5, lines[0]), (64, " ".join(lines) * 3000)]


def rows_of(found):
    return sorted((r["doc_id"], r["n_lines"], r["n_dropped"], r["text"]) for r in found.collect())


def test_every_key_gets_a_place_of_its_own():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (2, 50_000)).astype(np.uint64)
    keys[0, :1000] = keys[0, 0]
    places = PerfectHash(*keys).find(*keys)
    assert np.array_equal(np.sort(places), np.arange(50_000))
    assert PerfectHash(keys[0, :0], keys[1, :0]).find(*keys).max() == -1


def test_repeated_lines_go_but_for_the_last_document(spark):
    rows = made_up_rows(1)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert rows_of(drop_repeated_lines(docs)) == expected(rows, 40, 5)
    assert rows_of(drop_repeated_lines(docs, least_characters=1, least_documents=2)) == expected(rows, 1, 2)


def test_an_index_of_many_blocks_gives_the_same(spark, monkeypatch):
    rows = made_up_rows(2)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(repeated_lines, "SHARD_LINES", 3)
    monkeypatch.setattr(repeated_lines, "BLOCK_LINES", 6)
    assert rows_of(drop_repeated_lines(docs, least_characters=1, least_documents=2)) == expected(rows, 1, 2)


def test_odd_columns_null_ids_and_empty_tables(spark):
    line = "the same long line stands in every document here"
    docs = spark.createDataFrame([(k, line, "a") for k in (None, None, 1, 2, 3, 4)], "doc_id long, text string, drop string")
    docs = docs.withColumn("n_lines", docs["drop"])
    found = drop_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "drop", "n_lines", "n_lines_", "n_dropped"]
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found.collect()) == [(0, ""), (0, ""), (1, ""), (2, ""), (3, ""), (4, line)]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_query_returns_counts_and_digests(spark, tmp_path):
    rows = made_up_rows(3)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.documents_without_repeated_lines(spark, str(tmp_path))
    assert found.dtypes == [("doc_id", "bigint"), ("n_lines", "bigint"), ("n_dropped", "bigint"), ("kept_sha256", "string")]
    want = [(a, b, c, hashlib.sha256(d.encode()).hexdigest()) for a, b, c, d in expected(rows, 40, 5)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
