"""Exact deduplication: byte-wise equal texts, owned by terminals of radix tries.

Texts are dealt to partitions by byte length and a short prefix of their content
hash. There the full byte strings are inserted into compressed radix tries, one
for each length and prefix; a terminal holds the owner's id and the number of
copies. Hashes only deal and sort, they never make texts equal. Rows arrive in
order of their hash, so when a trie has grown to ``TRIE_BYTES`` its finished
subtrees can be written out and freed before the next text.

Every scan task folds its own copies first, so a text that makes up a third of
all rows crosses the shuffle once for each batch that holds it.

Texts are compared after lower-casing A-Z; null counts as empty. Of equal texts
the row with the largest (or smallest) id owns the group, and rows without an
id own a group only if no row of it has one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.documents import read_corpus_table

PICK = {"largest": max, "smallest": min}
PREFIX_BYTES = 2
TRIE_BYTES = 8 << 20


def shared_length(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Compressed trie of byte strings; each terminal holds (owner id, copies)."""

    class Node:
        __slots__ = ("label", "children", "owner", "copies")

        def __init__(self, label: bytes):
            self.label = label
            self.children: dict[int, RadixTrie.Node] = {}
            self.owner: int | None = None
            self.copies = 0

    def __init__(self, keep: str):
        self._root = self.Node(b"")
        self._pick = PICK[keep]

    def insert(self, text: bytes, owner: int | None, copies: int = 1) -> None:
        node, at = self._root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = self.Node(text[at:])
                at = len(text)
            elif text.startswith(child.label, at):
                at += len(child.label)
            else:
                shared = shared_length(child.label, text[at : at + len(child.label)])
                upper = node.children[text[at]] = self.Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                child = upper
                at += shared
            node = child
        ids = [x for x in (node.owner, owner) if x is not None]
        node.owner = self._pick(ids) if ids else None
        node.copies += copies

    def texts(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Every inserted text with its owner and number of copies."""
        stack = [(b"", self._root)]
        while stack:
            before, node = stack.pop()
            text = before + node.label
            if node.copies:
                yield text, node.owner, node.copies
            stack.extend((text, child) for child in node.children.values())


def _lowered(column: pa.Array) -> pa.Array:
    return pc.ascii_lower(column.fill_null("")).cast(pa.large_binary())


FOLDED_SCHEMA = pa.schema(
    [("n_bytes", pa.int64()), ("digest", pa.binary()), ("text", pa.binary()), ("owner", pa.int64()), ("copies", pa.int64())]
)


def _record(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _fold(rows: Iterable[tuple[int, bytes, bytes, int | None, int]], keep: str) -> Iterator[tuple]:
    """Merge rows of (length, digest, text, owner, copies) that arrive in (length, digest) order."""
    key, last, trie, held = None, None, RadixTrie(keep), 0
    for n_bytes, digest, text, owner, copies in rows:
        here = (n_bytes, digest[:PREFIX_BYTES])
        # All copies of a text follow each other, so the trie is complete whenever the digest changes.
        if digest != last and (here != key or held >= TRIE_BYTES):
            yield from _terminals(trie)
            key, trie, held = here, RadixTrie(keep), 0
        held += 0 if digest == last else n_bytes
        last = digest
        trie.insert(text, owner, copies)
    yield from _terminals(trie)


def _terminals(trie: RadixTrie) -> Iterator[tuple]:
    for text, owner, copies in trie.texts():
        yield len(text), hashlib.sha256(text).digest(), text, owner, copies


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "largest") -> DataFrame:
    """Texts that more than one row has: ``digest`` (SHA-256 of the normalised text), ``owner`` and ``copies``."""

    def fold_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _lowered(batch.column(1)).to_pylist()
            rows = [(len(t), hashlib.sha256(t).digest(), t, i, 1) for t, i in zip(texts, batch.column(0).to_pylist(), strict=True)]
            rows.sort(key=lambda r: r[:2])
            if rows:
                yield _record(list(_fold(rows, keep)), FOLDED_SCHEMA)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("digest", pa.binary()), ("owner", pa.int64()), ("copies", pa.int64())])
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        full: list[tuple] = []
        for _, digest, _, owner, copies in _fold(rows, keep):
            if copies > 1:
                full.append((digest, owner, copies))
            if len(full) == 10_000:
                yield _record(full, schema)
                full = []
        if full:
            yield _record(full, schema)

    source = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    return (
        source.mapInArrow(fold_scan, "n_bytes long, digest binary, text binary, owner long, copies long")
        .repartition("n_bytes", F.substring("digest", 1, PREFIX_BYTES))
        .sortWithinPartitions("n_bytes", "digest")
        .mapInArrow(fold_partition, "digest binary, owner long, copies long")
    )


def with_digest(docs: DataFrame, text_column: str = "text", digest_column: str = "text_digest") -> DataFrame:
    """All rows and columns of ``docs`` and the SHA-256 of each normalised text."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lowered = _lowered(batch.column(batch.schema.get_field_index(text_column)))
            digests = pa.array([hashlib.sha256(t.as_py()).digest() for t in lowered], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, digests], [*batch.schema.names, digest_column])

    return docs.mapInArrow(add, docs.select("*", F.lit(b"").alias(digest_column)).schema)


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "largest") -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    groups = copy_groups(docs, id_column, text_column, keep)
    rows = with_digest(docs.select(id_column, text_column), text_column).drop(text_column)
    return rows.join(groups.withColumnRenamed("digest", "text_digest"), "text_digest", "left").select(
        id_column,
        F.coalesce("owner", id_column).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (F.col("copies").isNull() | F.col("owner").eqNullSafe(F.col(id_column))).alias("kept"),
        F.lower(F.hex("text_digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "largest") -> DataFrame:
    """The rows of ``docs`` with one row left of every group of equal texts."""
    digest, owner = "text_digest", "text_owner"
    while {digest, owner} & set(docs.columns):
        digest, owner = f"{digest}_", f"{owner}_"
    groups = copy_groups(docs, id_column, text_column, keep)
    groups = groups.select(F.col("digest").alias(digest), F.struct("owner").alias(owner))
    return (
        with_digest(docs, text_column, digest)
        .join(groups, digest, "left")
        .where(F.col(owner).isNull() | F.col(owner)["owner"].eqNullSafe(F.col(id_column)))
        .dropDuplicates([digest])
        .select(*docs.columns)
    )


def exact_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the document that stays in its group of equal texts."""
    return exact_copies(read_corpus_table(spark, folder, "documents"))
