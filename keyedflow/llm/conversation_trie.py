"""The prefix trie of conversations: which beginnings they share, and how many words storing each beginning once saves.

Every turn (role and text) becomes a 16-byte id, so that a conversation is a byte string of fixed-width ids. Distinct
conversations are sorted over the cluster and cut into runs; each run is inserted into an adaptive radix tree, whose
nodes grow with their number of children and hold shared bytes as one path. Only depths that end a turn become nodes of
the result.

A node whose conversations all lie in one run is finished there. The few that reach over a run's ends, at most one for
each turn of its first and last conversation, are delivered in parts that add up: a conversation counts as new only the
nodes that the one before it in the sort order doesn't have. So neither a frequent first turn nor a conversation held
many times over ever comes together in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.tables import staged

ID_BYTES = 16
RUN_CONVERSATIONS = 20_000
NO_ENDS = hashlib.sha256().hexdigest()


class RadixNode:
    """Bytes shared by all entries below, then a byte for each child.

    ``keys`` lists the children's bytes for up to 16 children; from 17 on it is a table with the child's place for each of
    the 256 bytes; with more than 48 children these stand at their own byte and ``keys`` is not used.
    """

    __slots__ = ("path", "keys", "children", "entry", "first")

    def __init__(self, path: bytes, first: int, entry: int | None = None):
        self.path, self.first, self.entry = path, first, entry
        self.keys = bytearray()
        self.children: list[RadixNode | None] = []

    def child(self, byte: int) -> RadixNode | None:
        if len(self.children) <= 16:
            at = self.keys.find(byte)
            return self.children[at] if at >= 0 else None
        if len(self.children) <= 48:
            at = self.keys[byte]
            return self.children[at - 1] if at else None
        return self.children[byte]

    def add(self, byte: int, child: RadixNode) -> None:
        size = len(self.children)
        if size < 16:
            self.keys.append(byte)
        elif size < 48:
            if size == 16:
                places = bytearray(256)
                for at, key in enumerate(self.keys, 1):
                    places[key] = at
                self.keys = places
            self.keys[byte] = size + 1
        else:
            if size == 48:
                direct: list[RadixNode | None] = [None] * 256
                for key, at in enumerate(self.keys):
                    if at:
                        direct[key] = self.children[at - 1]
                self.keys, self.children = bytearray(), direct
            self.children[byte] = child
            return
        self.children.append(child)

    def replace(self, byte: int, child: RadixNode) -> None:
        size = len(self.children)
        self.children[self.keys.find(byte) if size <= 16 else self.keys[byte] - 1 if size <= 48 else byte] = child


def radix_tree(keys: list[bytes]) -> RadixNode:
    """The adaptive radix tree of distinct keys; an entry is the key's place in the list."""
    root = RadixNode(b"", 0)
    for entry, key in enumerate(keys):
        node, at, above, byte = root, 0, None, 0
        while True:
            path = node.path
            same = len(path)
            if key[at : at + same] != path:
                same = next((k for k, (x, y) in enumerate(zip(path, key[at:], strict=False)) if x != y), len(key) - at)
                upper = RadixNode(path[:same], node.first)
                node.path = path[same + 1 :]
                upper.add(path[same], node)
                above.replace(byte, upper)
                node = upper
            at += same
            if at == len(key):
                node.entry = entry
                break
            below = node.child(key[at])
            if below is None:
                node.add(key[at], RadixNode(key[at + 1 :], entry, entry))
                break
            above, byte, node, at = node, key[at], below, at + 1
    return root


def turn_sequences(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns in order as ``id`` (32 hexadecimal digits) and ``words``.

    Takes rows with conv_id, turn, role and text; null role or text count as empty, rows without conv_id are left out.
    Null turns come first. Equal turn numbers are ordered by role, the first 64 characters of the text, and id.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # The length keeps a role's end apart from a text's beginning.
    content = F.concat(F.length(role).cast("string"), F.lit(" "), role, text)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    turn = F.struct("turn", role, F.left(text, F.lit(64)), F.md5(content.cast("binary")).alias("id"), words.alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn")).filter("conv_id is not null")
    rows = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return rows.select("conv_id", F.transform("turns", lambda x: F.struct(x["id"].alias("id"), x["words"].alias("words"))).alias("turns"))


def _runs(values: pd.Series) -> Iterator[tuple[int, int]]:
    """Where equal neighbours start and end."""
    changes = np.flatnonzero((values != values.shift()).to_numpy()).tolist()
    return zip(changes, [*changes[1:], len(values)], strict=True)


def _joined_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids = batch["conv_id"].to_numpy()
        rows = [(batch["end"].iloc[a], ids[a], b - a, ",".join(map(str, ids[a:b].tolist()))) for a, b in _runs(batch["end"])]
        yield pd.DataFrame(rows, columns=["end", "conv_id", "n", "ids"])


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each end from its pieces in order, which are hashed one by one and never put together."""
    end = digest = None
    first = total = 0
    for batch in batches:
        done = []
        for own, conv_id, n, ids in batch[["end", "conv_id", "n", "ids"]].itertuples(index=False):
            if own == end:
                digest.update(b"," + ids.encode())
                total += n
                continue
            if end is not None:
                done.append((first, total, digest.hexdigest()))
            end, first, total, digest = own, conv_id, n, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["conv_id", "n", "ends"])
    if end is not None:
        yield pd.DataFrame([(first, total, digest.hexdigest())], columns=["conv_id", "n", "ends"])


def _distinct(sequences: DataFrame) -> DataFrame:
    """(conv_id, n, ends, key, words): each distinct sequence with its least conversation, their number and digest."""
    key = F.unhex(F.array_join(F.transform("turns", lambda x: x["id"]), ""))
    keyed = sequences.select("conv_id", key.alias("key"), F.transform("turns", lambda x: x["words"].cast("long")).alias("words"))
    keyed = staged(keyed.withColumn("end", F.md5("key")), "sequences")
    # Sorting by both columns splits a sequence that very many conversations have over several tasks.
    ids = keyed.select("end", "conv_id").repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id")
    pieces = ids.mapInPandas(_joined_ids, "end string, conv_id long, n long, ids string")
    pieces = pieces.repartition("end").sortWithinPartitions("end", "conv_id")
    return pieces.mapInPandas(_digests, "conv_id long, n long, ends string").join(keyed.drop("end"), "conv_id")


def _shared_turns(a: bytes, b: bytes | None) -> int:
    """How many turns two sequences begin with in common; -1 if there is no other sequence."""
    if b is None:
        return -1
    most = min(len(a), len(b)) // ID_BYTES
    return next((k for k in range(most) if a[k * ID_BYTES : (k + 1) * ID_BYTES] != b[k * ID_BYTES : (k + 1) * ID_BYTES]), most)


NODE_COLUMNS = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _trie_nodes(run: pd.DataFrame) -> pd.DataFrame:
    """The nodes of neighbouring sequences. Those that sequences outside may share carry the digest ``node``."""
    keys, words, last = run["key"].tolist(), run["words"].tolist(), len(run) - 1
    counts, conv_ids, ends = run["n"].tolist(), run["conv_id"].tolist(), run["ends"].tolist()
    earlier, later = _shared_turns(keys[0], run["before"].iloc[0]), _shared_turns(keys[-1], run["after"].iloc[-1])

    order = [(radix_tree(keys), 0, -1, -1)]
    for at, (node, stop, _, _) in enumerate(order):
        order += [(x, stop + 1 + len(x.path), stop // ID_BYTES, at) for x in node.children if x is not None]
    # Per radix node what its children add up to: conversations, least of them, last entry, leaves, words, top nodes.
    sums = [[0, None, -1, 0, 0, []] for _ in order]
    rows: list[list] = []
    for at in range(len(order) - 1, -1, -1):
        node, stop, above, parent = order[at]
        n, least, final, leaves, saved, tops = sums[at]
        if node.entry is not None:
            n, final = n + counts[node.entry], max(final, node.entry)
            least = conv_ids[node.entry] if least is None else min(least, conv_ids[node.entry])
        for depth in range(stop // ID_BYTES, above, -1):
            known, goes_on = node.first == 0 and depth <= earlier, final == last and depth <= later
            ended = node.entry is not None and depth * ID_BYTES == stop
            leaves += ended and not tops and not goes_on
            saved += (n - (not known)) * int(words[node.first][depth - 1]) if depth else 0
            digest = hashlib.md5(keys[node.first][: depth * ID_BYTES]).hexdigest() if known or goes_on else None
            children = sum(not rows[k][-1] for k in tops)
            for k in tops:
                rows[k][2], rows[k][9] = (None, digest) if digest else (least, None)
            tops = [len(rows)]
            rows.append([least, depth, None, n, children, leaves, saved, ends[node.entry] if ended else None, digest, None, known])
        if parent >= 0:
            up = sums[parent]
            up[0], up[1], up[2] = up[0] + n, least if up[1] is None else min(up[1], least), max(up[2], final)
            up[3], up[4] = up[3] + leaves, up[4] + saved
            up[5] += tops
    names = [x.split()[0] for x in NODE_COLUMNS.split(", ")]
    return pd.DataFrame([x[:-1] for x in rows], columns=[*names, "node", "parent"]).astype({"parent_conv_id": "Int64"})


def _tries(run_size: int):
    """A step that makes tries of up to about ``run_size`` neighbouring sequences of one range."""

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            for start, stop in _runs(batch["range"]):
                for part in (batch.iloc[k : min(k + run_size, stop)] for k in range(start, stop, run_size)):
                    if held and (held[0]["range"].iloc[0] != part["range"].iloc[0] or sum(map(len, held)) >= run_size):
                        yield _trie_nodes(pd.concat(held))
                        held = []
                    held.append(part)
        if held:
            yield _trie_nodes(pd.concat(held))

    return step


def prefix_trie(sequences: DataFrame, run_size: int = RUN_CONVERSATIONS) -> DataFrame:
    """The nodes of the trie of ``sequences``: one row for each distinct beginning, the empty one included.

    Takes one row for each conversation: conv_id and turns, as ``turn_sequences`` gives them; conversations without turns
    count for the root. Columns: conv_id (least of the node's conversations), depth in turns, parent_conv_id (null for the
    root), n_convs, n_children, n_leaves (childless nodes below, itself included), saved_tokens (words that storing each
    node of the subtree once saves) and ends_sha256 (digest of the ascending, comma-joined ids of the conversations that
    end at the node). No conversations give no rows.
    """
    found = _distinct(sequences).repartitionByRange("key").sortWithinPartitions("key")
    found = staged(found.withColumn("range", F.spark_partition_id()), "sorted_sequences")
    # Each sequence's neighbours in the sort order; those of a range's first and last one lie in other ranges.
    bounds = found.groupBy("range").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    by_range, by_key = Window.orderBy("range"), Window.partitionBy("range").orderBy("key")
    bounds = bounds.select("range", F.lag("high").over(by_range).alias("earlier"), F.lead("low").over(by_range).alias("later"))
    found = found.join(bounds, "range").withColumns({
        "before": F.coalesce(F.lag("key").over(by_key), "earlier"),
        "after": F.coalesce(F.lead("key").over(by_key), "later"),
    })
    parts = staged(found.drop("earlier", "later").mapInPandas(_tries(run_size), f"{NODE_COLUMNS}, node string, parent string"), "trie_nodes")

    names = parts.columns[:8]
    whole = parts.filter("node is null").select(*names, "parent")
    shared = parts.filter("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256"),
        F.max("parent").alias("parent"),
    )
    nodes = whole.unionByName(shared.select(*names, "parent"))
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("least"))
    below = nodes.filter("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("least"))
    nodes = below.select(*names).union(nodes.filter("parent is null").select(*names))
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
