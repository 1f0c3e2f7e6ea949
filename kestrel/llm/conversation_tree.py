"""Prefix tree of conversations, built by peeling their last turns off.

A node stands for a distinct sequence of first turns. Conversations are laid out in the order of
their turns, so that those below a node lie next to one another. Each batch of rows is peeled from
its greatest depth: conversations that end there merge with the nodes left from the depth below,
the last turn is stripped, and what remains is grouped again. Every node is found and summed up in
that one descent. Only nodes on the way to a batch's first and last row can go on in another
batch. They are few, and are peeled again together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.stages import stored

#: Bytes of a turn in a path: 16 of a digest of its role and text, 4 of its number of words.
TURN = 20
#: Rows left over that a single task peels at the end.
LAST_ROWS = 10_000

_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_ROWS = "path binary, conv_id long, ends string, " + ", ".join(f"{c} long" for c in _SUMS)
_PEELED = f"kind string, {_ROWS}, depth int, parent_conv_id long, parent_key binary, key binary"
_ARROW = pa.schema([("kind", pa.string()), ("path", pa.binary()), ("conv_id", pa.int64()), ("ends", pa.string()), *((c, pa.int64()) for c in _SUMS),
                    ("depth", pa.int32()), ("parent_conv_id", pa.int64()), ("parent_key", pa.binary()), ("key", pa.binary())])


def gather_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) with each conversation's (role, text) pairs in the order of ``turn``.

    A null turn comes first; a null role or text becomes empty. Equal turn numbers are ordered by
    role and text, repeated rows stay. Rows without a conv_id are left out. A conversation becomes
    one row, so its texts must fit into a task's memory.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    own = F.sort_array(F.collect_list(turn))
    return (turns.where("conv_id is not null").groupBy("conv_id").agg(own.alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns")))


def _path(turns: Column) -> Column:
    """All turns as fixed-length byte strings, one after another."""
    def step(t: Column) -> Column:
        digest = F.sha2(F.concat(F.length(t.role).cast("string"), F.lit(":"), t.role, t.text).cast("binary"), 256)
        return F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.regexp_count(t.text, F.lit(r"[^\x20\x09-\x0D]+"))), 8, "0"))
    return F.unhex(F.array_join(F.transform(turns, step), ""))


def _key(path: bytes) -> bytes:
    return blake2b(path, digest_size=16).digest()


def _shared_turns(data: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Turns that each row's path has in common with the row before; -1 for the first row."""
    shared = np.zeros(len(size), np.int64)
    shared[0] = -1
    alike, depth = np.arange(1, len(size)), 0
    while len(alike):
        alike = alike[np.minimum(size[alike], size[alike - 1]) > depth]
        alike = alike[(data[first[alike] + depth] == data[first[alike - 1] + depth]).all(axis=1)]
        depth += 1
        shared[alike] = depth
    return shared


def _peel(rows: pa.RecordBatch, last: bool) -> pa.RecordBatch:
    """All nodes of rows in path order, and what must be peeled with other batches unless ``last``.

    Kinds of rows in the result: ``node``; ``open`` for a node that may go on in another batch,
    without its open children; ``ends`` for the conversations that end at an open node.
    """
    paths, ids, ends = (rows.column(c).to_pylist() for c in ("path", "conv_id", "ends"))
    size = np.array([len(p) // TURN for p in paths])
    first = np.cumsum(size) - size
    shared = _shared_turns(np.frombuffer(b"".join(paths), np.uint8).reshape(-1, TURN), first, size)
    own = np.column_stack([rows.column(c).to_numpy() for c in _SUMS])
    least = np.array(ids)
    again = ends[0] is None  # these rows have been peeled before
    out: list[dict] = []
    below: list[dict] = []  # nodes left from the depth below, with the row of each
    for depth in range(int(size.max()), -1, -1):
        ended = np.flatnonzero(size == depth)
        row = np.concatenate([ended, np.array([n["row"] for n in below], np.int64)])
        if not len(row):
            continue
        group = np.cumsum(shared < depth)  # rows that share their first turns
        groups, start, node = np.unique(group[row], return_index=True, return_inverse=True)
        sums = np.zeros((len(groups), len(_SUMS)), np.int64)
        np.add.at(sums, node, np.concatenate([own[ended], np.array([n["sums"] for n in below], np.int64).reshape(-1, len(_SUMS))]))
        smallest = np.full(len(groups), np.iinfo(np.int64).max)
        np.minimum.at(smallest, node, np.concatenate([least[ended], np.array([n["conv_id"] for n in below], np.int64)]))
        members: list[list[str]] = [[] for _ in groups]
        if not again:
            for i, g in zip(ended.tolist(), node):
                members[g].append(ends[i])
        edges = () if last else {int(group[i]) for i in (0, -1) if size[i] >= depth}
        found = []
        for g, label in enumerate(groups.tolist()):
            at = int(row[start[g]])
            n, children, leaves, saved = sums[g].tolist()
            path = paths[at][:depth * TURN]
            is_open = label in edges
            key = _key(path) if is_open or again else None
            found.append({"row": at, "open": is_open, "conv_id": int(smallest[g]), "key": key, "depth": depth})
            if is_open:
                out.append({"kind": "open", "path": path, "conv_id": int(smallest[g])} | dict(zip(_SUMS, sums[g].tolist())))
                if members[g]:
                    out.append({"kind": "ends", "key": key, "conv_id": int(members[g][0]), "ends": ",".join(members[g])})
                continue
            saved += (n - 1) * int.from_bytes(path[-4:], "big")
            leaves = leaves or 1
            found[-1] |= {"n_convs": n, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "sums": (n, 1, leaves, saved),
                          "ends": None if again else sha256(",".join(members[g]).encode()).hexdigest()}
        for child, g in zip(below, node[len(ended):]):
            parent = found[g]
            child |= {"parent_key": parent["key"]} if parent["open"] else {"parent_conv_id": parent["conv_id"]}
        out += [{"kind": "node"} | n for n in below]
        below = [n for n in found if not n["open"]]
    out += [{"kind": "node"} | n for n in below]  # the root, if it is complete
    return pa.RecordBatch.from_pylist(out, schema=_ARROW)


def _digests(pieces: DataFrame) -> DataFrame:
    """(key, digest) of the ids that end at each open node, read in order piece by piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, sha256()
        for batch in batches:
            done = []
            for new, ids in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
                if new != key:
                    if key is not None:
                        done.append((key, digest.hexdigest()))
                    key, digest = new, sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield pa.record_batch([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["key", "digest"])
        if key is not None:
            yield pa.record_batch([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "digest"])

    return (pieces.repartition("key").sortWithinPartitions("key", "conv_id").select("key", "ends")
            .mapInArrow(run, "key binary, digest string"))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns of (conv_id, turns array<struct<role, text>>).

    conv_id is the smallest member, parent_conv_id the parent's (null for the root, which has no
    turn). n_convs counts members, n_children the children, n_leaves the childless nodes in the
    subtree. saved_tokens sums (n_convs - 1) times the words of the last turn over the subtree:
    what is saved by processing shared beginnings once. ends_sha256 is the digest of the ids of
    conversations that end at the node, ascending and joined by commas.

    Conversations without turns are members of the root. Null turns count as none; conv_id must
    not be null, and a repeated one counts each time. An empty table gives an empty result. Other
    columns are ignored. However many conversations share their turns, a task holds one batch.
    """
    rows = stored(conversations.select(F.coalesce(_path(F.col("turns")), F.lit(b"")).alias("path"), F.col("conv_id").cast("long").alias("conv_id"),
                                       F.col("conv_id").cast("string").alias("ends"), F.lit(1).cast("long").alias("n_convs"),
                                       *(F.lit(0).cast("long").alias(c) for c in _SUMS[1:])), "conversation-paths")
    nodes = pieces = None
    before, count = None, rows.count()
    while True:
        last = count <= LAST_ROWS or before is not None and count > before / 2

        def run(batches: Iterator[pa.RecordBatch], last: bool = last) -> Iterator[pa.RecordBatch]:
            if last:
                batches = pa.Table.from_batches(batches, _BATCH).combine_chunks().to_batches()
            return (_peel(b, last) for b in batches if b.num_rows)

        laid = rows.repartition(1) if last else rows.repartitionByRange("path", "conv_id")
        peeled = stored(laid.sortWithinPartitions("path", "conv_id").mapInArrow(run, _PEELED), "peeled-conversations")
        of = {kind: peeled.where(F.col("kind") == kind) for kind in ("node", "open", "ends")}
        nodes = of["node"] if nodes is None else nodes.unionAll(of["node"])
        pieces = of["ends"] if pieces is None else pieces
        if last:
            break
        rows = of["open"].select(*rows.columns)
        before, count = count, rows.count()
    return _joined(nodes, pieces)


_BATCH = pa.schema([_ARROW.field(c) for c in ("path", "conv_id", "ends", *_SUMS)])


def _joined(nodes: DataFrame, pieces: DataFrame) -> DataFrame:
    """Nodes with the parents and ends that were not known when they were peeled."""
    opened = nodes.where("key is not null")
    parents = opened.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    late = nodes.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("parent")).select(*nodes.columns)
    nodes = nodes.where("parent_key is null").unionAll(late)
    found = nodes.where("key is not null").join(_digests(pieces), "key", "left").withColumn(
        "ends", F.coalesce("digest", F.sha2(F.lit(b""), 256))).select(*nodes.columns)
    return nodes.where("key is null").unionAll(found).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", *_SUMS[:3], "saved_tokens", F.col("ends").alias("ends_sha256"))
