"""The conversation trie against a plain dictionary of prefixes; all turns are made up here."""

import hashlib
import random
from collections import defaultdict

import pytest

from keyedflow.llm.conversation_trie import prefix_trie, radix_tree, turn_sequences


def expected(conversations):
    """Nodes of {conv_id: [(role, text), ...]} by prefix."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = []
    for node in members:
        below = [x for x in members if x[: len(node)] == node]
        out.append((
            min(members[node]),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(members[node]),
            len(children[node]),
            sum(not children[x] for x in below),
            sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def made_up(seed, size=150):
    rng = random.Random(seed)
    texts = ["", "hello", "how are you", "fine  thanks", "tell me more", "ok ok ok"]
    found = {k * 7: [(rng.choice("ua"), rng.choice(texts[:3])) for _ in range(rng.randrange(6))] for k in range(size)}
    long = [("u", f"turn number {k}") for k in range(300)]
    return found | {5000 + k: [("u", "hello"), ("a", "hello")] for k in range(60)} | {6000: long, 6001: long[:-1], 6002: long + long, -3: long[:7]}


def turns_table(spark, conversations):
    rows = [(c, k, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def rows_of(nodes):
    return sorted((tuple(r) for r in nodes.collect()), key=str)


@pytest.mark.parametrize("size", [3, 5, 20, 60, 256])
def test_radix_nodes_of_every_layout_find_their_keys(size):
    rng = random.Random(size)
    keys = sorted({bytes([rng.randrange(size), *(rng.randrange(3) for _ in range(rng.randrange(9)))]) for _ in range(2000)} | {b""})
    root = radix_tree(keys)
    for entry, key in enumerate(keys):
        node, at = root, 0
        while at < len(key):
            node = node.child(key[at])
            assert key[at + 1 : at + 1 + len(node.path)] == node.path
            at += 1 + len(node.path)
        assert node.entry == entry


@pytest.mark.parametrize("run", [1, 7, 20_000])
def test_trie_equals_a_dictionary_of_prefixes(spark, run):
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "5", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items() if run == 7 else ():
        spark.conf.set(name, value)
    try:
        conversations = {c: x for c, x in made_up(run).items() if x}
        assert rows_of(prefix_trie(turn_sequences(turns_table(spark, conversations)), run)) == expected(conversations)
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_turn_order_nulls_and_extra_columns(spark):
    rows = [(1, 2, "a", "last"), (1, None, None, None), (1, 1, "u", "b"), (1, 1, "u", "a"), (2, 1, "", ""), (None, 1, "u", "x"), (3, None, "", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as id", "2 as words")
    want = {1: [("", ""), ("u", "a"), ("u", "b"), ("a", "last")], 2: [("", "")], 3: [("", "")]}
    assert rows_of(prefix_trie(turn_sequences(turns))) == expected(want)
    assert prefix_trie(turn_sequences(turns.limit(0))).count() == 0


def test_conversations_without_turns_belong_to_the_root(spark):
    empty = spark.createDataFrame([(4, []), (2, [])], "conv_id long, turns array<struct<id string, words long>>")
    assert rows_of(prefix_trie(empty)) == expected({4: [], 2: []})
