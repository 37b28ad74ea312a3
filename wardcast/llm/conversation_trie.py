"""Prefix trie of conversations: which openings they share and what sharing saves.

A node is a distinct sequence of first turns. Its key is a 128-bit digest that
is chained from turn to turn, so equal prefixes have equal keys wherever they
are computed.

1. Each conversation becomes a path of node keys. Grouping all paths by key
   gives every node its members; the smallest member owns the node.
2. Paths are dealt to tasks by conversation. A task takes them in shards of a
   bounded number of rows. Each shard enumerates its distinct keys, gives each a
   slot of a minimal perfect hash table, scatters what its nodes own into flat
   arrays and adds it up through an array of parent slots, deepest nodes first.
3. A node's total is the sum of its shards' totals, since every value is owned
   once.

A conversation that opens like a third of all others is only a key of partial
sums, and one longer than a shard is carried on into the next one.

Null roles and texts count as empty. Turns are ordered by number, null first,
and equal numbers by their content; repeated rows are turns of their own.
Conversations without turns end at the root, and no conversations give no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.documents import stored
from wardcast.llm.slot_table import KEY, SlotTable

ROOT = bytes(16)
NO_NODE = bytes([255]) * 16  # stands for the parent of the root
SHARD_ROWS = 200_000  # rows of paths that a task holds at a time
PACKED_IDS = 50_000  # member ids that travel as one text

WORDS = r"[^\x20\x09-\x0D]+"


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and prefix: ``node``, ``parent``, ``depth``, ``words`` of the last turn, ``last``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), content.alias("content"), F.regexp_count(text, F.lit(WORDS)).alias("words"))
    starts = conversations.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("binary").alias("content"), F.lit(0).alias("words"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The row without content opens its conversation; a row is passed on once the next one is known.
        held = None
        for batch in batches:
            out = []
            for conv_id, content, words in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3)), strict=True):
                if held:
                    out.append((*held, content is None))
                if content is None:
                    held = (conv_id, 0, ROOT, None, 0)
                else:
                    _, depth, parent, _, _ = held
                    held = (conv_id, depth + 1, hashlib.blake2b(parent + content, digest_size=16).digest(), parent, words)
            yield _record(out, _PATH)
        if held:
            yield _record([(*held, True)], _PATH)

    ordered = starts.unionByName(rows).repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", F.col("content").isNotNull(), F.col("turn").asc_nulls_first(), "content")
    return ordered.mapInArrow(chain, "conv_id long, depth long, node binary, parent binary, words long, last boolean")


_PATH = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("words", pa.int64()), ("last", pa.bool_())])


def _record(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _keys(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=KEY)


class Shard(NamedTuple):
    """Paths of some conversations, deepest rows of each first.

    ``own`` holds per row what its node owns: itself (1), leaves, saved words.
    """

    depth: np.ndarray
    node: np.ndarray
    parent: np.ndarray
    own: np.ndarray


class Passed(NamedTuple):
    """Children, leaves and saved words for a node of the next shard."""

    node: np.ndarray
    sums: np.ndarray


def shard_totals(shard: Shard, passed: Passed | None) -> tuple[np.ndarray, np.ndarray, Passed | None]:
    """The shard's distinct nodes and, for each, its children, and leaves and saved words of its subtree.

    If the last row's parent is not in the shard, its conversation goes on in
    the next one, and what it adds there is returned as well.
    """
    table = SlotTable(shard.node)
    slot = table.find(shard.node)
    above = np.full(len(table), -1)
    above[slot] = table.find(shard.parent)
    level = np.zeros(len(table), dtype=np.int64)
    level[slot] = shard.depth
    sums = np.zeros((len(table), 3), dtype=np.int64)
    np.add.at(sums, slot, shard.own)
    nodes, sums[:, 0] = sums[:, 0].copy(), 0
    if passed:
        sums[table.find(passed.node)] += passed.sums
    linked = np.flatnonzero(above >= 0)
    np.add.at(sums[:, 0], above[linked], nodes[linked])
    linked = linked[np.argsort(-level[linked], kind="stable")]
    for same_depth in np.split(linked, np.flatnonzero(np.diff(level[linked])) + 1):
        np.add.at(sums[:, 1:], above[same_depth], sums[same_depth, 1:])
    top = slot[-1]
    cut = shard.depth[-1] > 0 and above[top] < 0
    return table.keys, sums, Passed(shard.parent[-1:], np.r_[nodes[top], sums[top, 1:]]) if cut else None


def _subtree_totals(paths: DataFrame, nodes: DataFrame, shard_rows: int) -> DataFrame:
    """Per node its ``n_children``, and the leaves and saved words of its subtree."""

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed = None

        def totals(rows: pa.Table) -> pa.RecordBatch:
            nonlocal passed
            depth, node, parent, *own = (rows.column(k).combine_chunks() for k in range(1, 7))
            shard = Shard(depth.to_numpy(), _keys(node), _keys(parent), np.stack([c.to_numpy() for c in own], axis=1))
            keys, sums, passed = shard_totals(shard, passed)
            columns = [pa.array([k.tobytes() for k in keys], pa.binary()), *(pa.array(c) for c in sums.T.copy())]
            return pa.RecordBatch.from_arrays(columns, ["node", "n_children", "n_leaves", "saved_tokens"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= shard_rows:
                rows = pa.Table.from_batches(held)
                # Up to two rows tell of one node of a path; they stay together.
                place = np.stack([rows.column(k).to_numpy() for k in (0, 1)], axis=1)
                whole = len(rows) - 1
                while whole and (place[whole - 1] == place[-1]).all():
                    whole -= 1
                if whole:
                    yield totals(rows.slice(0, whole))
                    held = rows.slice(whole).to_batches()
        if sum(map(len, held)):
            yield totals(pa.Table.from_batches(held))

    above = F.coalesce("parent", F.lit(NO_NODE)).alias("parent")
    nothing = [F.lit(0).cast("long").alias(c) for c in ("own_node", "own_leaves", "own_saved")]
    owned = nodes.select(
        "conv_id",
        "depth",
        "node",
        above,
        F.lit(1).cast("long").alias("own_node"),
        F.col("last").cast("long").alias("own_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("own_saved"),
    )
    rows = paths.select("conv_id", "depth", "node", above, *nothing).unionByName(owned)
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("depth").desc(), "own_node")
    totals = dealt.mapInArrow(accumulate, "node binary, n_children long, n_leaves long, saved_tokens long")
    return totals.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the comma-joined ids, in ascending order, of conversations that end there.

    Ids are first joined into longer texts where a range of them lies, so the
    task that hashes a very common conversation reads few rows, one at a time.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: list[tuple[bytes, int, list[str]]] = []
            for node, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not runs or runs[-1][0] != node or len(runs[-1][2]) >= PACKED_IDS:
                    runs.append((node, conv_id, []))
                runs[-1][2].append(str(conv_id))
            columns = [pa.array([r[0] for r in runs], pa.binary()), pa.array([r[1] for r in runs], pa.int64()), pa.array([",".join(r[2]) for r in runs], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for here, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if here == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = here, hashlib.sha256(ids.encode())
            yield _record(done, _DIGEST)
        if state:
            yield _record([(node, state.hexdigest())], _DIGEST)

    packed = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(pack, "node binary, first long, ids string")
    return packed.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


_DIGEST = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])


def prefix_trie(turns: DataFrame, conversations: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    lists every ``conv_id`` once, also those without turns. Columns:

    - ``conv_id``: smallest conversation that starts so; ``depth``: number of turns
    - ``parent_conv_id``: ``conv_id`` of the sequence without its last turn
    - ``n_convs``: conversations that start so; ``n_children``: different next turns
    - ``n_leaves``: sequences in the subtree that none continues
    - ``saved_tokens``: words that need no second pass if the subtree's shared turns are processed once
    - ``ends_sha256``: digest of the ids of conversations that end here
    """
    paths = stored(_paths(turns, conversations), "conversation-paths")
    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.min("parent").alias("parent"),
        F.min("words").alias("words"),
        F.count("*").alias("n_convs"),
        F.min("last").alias("last"),
    )
    nodes = stored(nodes, "conversation-nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = _end_digests(paths.where("last").select("node", "conv_id"))
    return (
        nodes.join(_subtree_totals(paths, nodes, shard_rows), "node")
        .join(ends, "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
