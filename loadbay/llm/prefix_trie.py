"""The trie of shared conversation openings, with totals of every subtree.

A node is a distinct sequence of first turns; the conversations that start with it are its
members.  Totals pass from the leaves to the root by time-forward processing: nodes are
sorted by level, deepest first, and each sends its totals to its parent through a priority
queue, which hands them over when the parent's turn comes.  The queue spills sorted runs, so
memory is bounded.  The trie is cut into shards below its busiest nodes; shards run side by
side, and their roots' totals then pass through the few busy nodes above.

Texts are never shuffled: each turn becomes a digest and a length first.  A conversation's
turns are read as a stream by one task.  Turns are ordered by `turn`, nulls first, and equal
ones by their digest.  Null roles and texts are empty, rows without a conv_id are left out,
repeated rows are turns of their own, and other columns are ignored.  Without conversations
there are no nodes.
"""

from __future__ import annotations

import hashlib
import heapq
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.llm.staging import new_folder, staged

ROOT = bytes(16)
BUSY_NODES = 10_000
"""The nodes that hold more than this part of all turns are fewer than this number."""
ROWS_AT_ONCE = 10_000

PATHS = "conv_id long, depth int, node binary, parent binary, chars long, ends boolean"
TOTALS = "shard binary, depth int, node binary, parent binary, own long, n_children long, n_leaves long, saved_tokens long"
_RUN = pa.schema([("level", pa.int64()), ("node", pa.binary()), ("children", pa.int64()), ("leaves", pa.int64()), ("saved", pa.int64())])


class MessageQueue:
    """A priority queue of (level, node, children, leaves, saved).

    Beyond `limit` messages, all are written to `folder` as a sorted run and merged back.
    """

    def __init__(self, folder: str, limit: int = 500_000):
        self.folder, self.limit = folder, limit
        self.held: list[tuple] = []
        self.runs: list[tuple] = []  # the first message of each run, its number, and the rest

    def push(self, message: tuple) -> None:
        heapq.heappush(self.held, message)
        if len(self.held) > self.limit:
            self._spill()

    def _spill(self) -> None:
        files, folder = pa.fs.FileSystem.from_uri(self.folder)
        files.create_dir(folder)
        path = f"{folder}/{uuid.uuid4().hex}"
        messages, self.held = sorted(self.held), []
        with files.open_output_stream(path) as out, pa.ipc.new_stream(out, _RUN) as writer:
            for start in range(0, len(messages), ROWS_AT_ONCE):
                writer.write(pa.record_batch([pa.array(c) for c in zip(*messages[start : start + ROWS_AT_ONCE])], schema=_RUN))
        self._advance(len(self.runs), self._read(files, path))

    def _read(self, files, path: str) -> Iterator[tuple]:
        with files.open_input_stream(path) as source:
            for batch in pa.ipc.open_stream(source):
                yield from zip(*(c.to_pylist() for c in batch.columns))
        files.delete_file(path)

    def _advance(self, number: int, rest: Iterator[tuple]) -> None:
        message = next(rest, None)
        if message is not None:
            heapq.heappush(self.runs, (message, number, rest))

    def take(self, level: int, node: bytes) -> tuple[int, int, int]:
        """Remove all messages to a node and add them up."""
        children = leaves = saved = 0
        while True:
            spilled = self.runs and (not self.held or self.runs[0][0] < self.held[0])
            first = self.runs[0][0] if spilled else self.held[0] if self.held else None
            if first is None or first[:2] != (level, node):
                return children, leaves, saved
            if spilled:
                _, number, rest = heapq.heappop(self.runs)
                self._advance(number, rest)
            else:
                heapq.heappop(self.held)
            children, leaves, saved = children + first[2], leaves + first[3], saved + first[4]


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each node by a digest of its parent and its last turn, for rows in order of conversation and depth."""
    node = ROOT
    for batch in batches:
        nodes, parents = [], []
        for depth, turn in zip(batch.column("depth").to_pylist(), batch.column("digest").to_pylist()):
            parents.append(node if depth else None)
            node = hashlib.md5(node + turn).digest() if depth else ROOT
            nodes.append(node)
        columns = [batch.column("conv_id"), batch.column("depth"), pa.array(nodes, pa.binary()), pa.array(parents, pa.binary())]
        yield pa.RecordBatch.from_arrays([*columns, batch.column("chars"), batch.column("ends")], names=["conv_id", "depth", "node", "parent", "chars", "ends"])


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, from the root: its node, and whether the conversation ends there."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(
        F.col("conv_id").cast("long"), F.lit(1).alias("level"), "turn", digest.alias("digest"), F.char_length(text).cast("long").alias("chars")
    )
    none = F.lit(None)
    roots = conversations.select(
        F.col("conv_id").cast("long"), F.lit(0), none.cast(turns.schema["turn"].dataType), none.cast("binary"), F.lit(0).cast("long")
    )
    order = Window.partitionBy("conv_id").orderBy("level", "turn", "digest")
    placed = rows.union(roots.distinct()).where("conv_id is not null").select(
        "conv_id", (F.row_number().over(order) - 1).alias("depth"), "digest", "chars", F.lead("level").over(order).isNull().alias("ends")
    )
    return placed.sortWithinPartitions("conv_id", "depth").mapInArrow(_chain, PATHS)


def _pass_up(folder: str):
    """A function for mapInArrow that adds the totals of all children, for rows sorted by shard and level."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, queue = None, MessageQueue(folder)
        for batch in batches:
            columns = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            found = []
            for i, (here, depth, node, parent) in enumerate(zip(columns["shard"], columns["depth"], columns["node"], columns["parent"])):
                if here != shard:  # what is left goes to the node above the shard, outside this task
                    shard, queue = here, MessageQueue(folder)
                children, leaves, saved = queue.take(-depth, node)
                children, leaves = children + columns["n_children"][i], leaves + columns["n_leaves"][i]
                saved += columns["saved_tokens"][i] + columns["own"][i]
                leaves = leaves if children else 1
                found.append((children, leaves, saved))
                if node != shard and parent is not None:
                    queue.push((1 - depth, parent, 1, leaves, saved))
            totals = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *totals], names=batch.schema.names)

    return run


def _with_totals(nodes: DataFrame, folder: str) -> DataFrame:
    ordered = nodes.select(*TOTALS.replace(",", "").split()[::2]).repartition("shard")
    return ordered.sortWithinPartitions("shard", F.desc("depth"), "node").mapInArrow(_pass_up(folder), TOTALS)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring rows of a node as one row: its first conv_id and all of them as text."""
    for batch in batches:
        runs: list[list] = []
        for node, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if not runs or runs[-1][0] != node:
                runs.append([node, conv_id, []])
            runs[-1][2].append(str(conv_id))
        columns = list(zip(*((node, first, ",".join(ids)) for node, first, ids in runs))) or [[], [], []]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.string()))], names=["node", "first", "ids"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's ids, from its runs in order."""
    current, digest = None, None
    result = lambda done: pa.record_batch([pa.array([n for n, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())], names=["node", "ends_sha256"])
    for batch in batches:
        done = []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if node != current:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield result(done)
    if current is not None:
        yield result([(current, digest.hexdigest())])


def _ending_ids(paths: DataFrame) -> DataFrame:
    """Per node where conversations end, the hash of their ids; copies of one conversation are joined side by side first."""
    ends = paths.where("ends").select("node", "conv_id")
    runs = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_joined_ids, "node binary, first long, ids string")
    return runs.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hashed_ids, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over `turns` (conv_id, turn, role, text).

    `conversations` (conv_id) names all conversations, if some may have no turn.  A node is
    known by its smallest member `conv_id` and its `depth`.  `saved_tokens` adds up, over the
    subtree, the characters of a node's last text that all members but one could share;
    `ends_sha256` hashes the ids of the conversations that end at the node.
    """
    spark = turns.sparkSession
    paths = staged(_paths(turns, turns.select("conv_id") if conversations is None else conversations), "trie-paths")
    busy = paths.groupBy("node").count().where(F.col("count") > paths.count() / BUSY_NODES).select("node", F.lit(True).alias("busy"))
    busy = staged(busy, "busy-nodes")  # fewer than BUSY_NODES rows, whatever the input
    below = F.when(F.col("busy").isNull(), F.col("node"))
    shard = F.first(below, ignorenulls=True).over(Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0))
    placed = paths.join(F.broadcast(busy), "node", "left").withColumn("shard", shard)
    nodes = placed.groupBy("node").agg(
        *(F.min(c).alias(c) for c in ("conv_id", "depth", "parent", "chars", "shard")), F.count(F.lit(1)).alias("n_convs")
    )
    zero = F.lit(0).cast("long")
    own = ((F.col("n_convs") - 1) * F.col("chars")).alias("own")
    nodes = staged(nodes.select("*", own, *(zero.alias(c) for c in ("n_children", "n_leaves", "saved_tokens"))), "trie-nodes")

    folder = new_folder(spark, "trie-messages")
    lower = staged(_with_totals(nodes.where("shard is not null"), folder), "shard-totals")
    sent = lower.where("node = shard").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    top = nodes.where("shard is null").drop("n_children", "n_leaves", "saved_tokens").join(sent, "node", "left")
    upper = _with_totals(top.fillna(0, ["n_children", "n_leaves", "saved_tokens"]), folder)

    totals = lower.union(upper).select("node", "n_children", "n_leaves", "saved_tokens")
    names = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "shard")
    columns = ["node", "parent", "conv_id", "depth", "n_convs"]
    is_top = F.col("shard").isNull() | (F.col("shard") == F.col("node"))  # below a busy node or the root's own
    named = nodes.where(is_top).select(*columns).join(F.broadcast(names.where("shard is null").drop("shard")), "parent", "left")
    # a parent outside the busy nodes has few children, so no key is hot
    named = named.unionByName(nodes.where(~is_top).select(*columns).join(names.where("shard is not null").drop("shard"), "parent"))
    found = named.join(totals, "node").join(_ending_ids(paths), "node", "left")
    return found.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
