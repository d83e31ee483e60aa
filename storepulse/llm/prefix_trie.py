"""Prefix trie of conversations: what they share from their first turn on, and how much text that saves.

A burst trie.  All conversations begin in one container under the root.  A
container that holds too many turns bursts: its conversations go on to
containers under the next turn, and the place it had becomes a head of the trie.
The containers that are left fit in a task, where their conversations are sorted
and swept into nodes.  The heads are then summed up from what hangs below them.
Equal conversations travel as one, with a count, so copies never fill a container.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.lineage import join_broadcast
from storepulse.session import cut_lineage

#: Turns above which a container bursts.
CONTAINER_TURNS = 50_000
KEY_BYTES = 16
ROOT = b""

NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation the key of every prefix of its turns, each made from the one before."""
    for batch in batches:
        turns = batch.column("turns")
        keys, ends = turns.flatten().field("key").to_pylist(), turns.value_lengths().to_pylist()
        path, last, at = [], [], 0
        for n in ends:
            key = ROOT
            for turn in keys[at : at + n]:
                key = hashlib.blake2b(key + turn, digest_size=KEY_BYTES).digest()
                path.append(key)
            last.append(key)
            at += n
        offsets = pa.array([0, *ends], pa.int32()).to_numpy().cumsum(dtype="int32")
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(last, pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(path, pa.binary())), pa.ListArray.from_arrays(offsets, turns.flatten().field("size"))],
            names=["id", "sequence", "path", "sizes"],
        )


def _place(path: Column | str, depth: Column) -> Column:
    """Key of the prefix of ``depth`` turns."""
    return F.when(depth == 0, F.lit(ROOT)).otherwise(F.try_element_at(path, depth))


def burst(sequences: DataFrame, limit: int = CONTAINER_TURNS) -> DataFrame:
    """Add ``head``: how many places on a sequence's path have burst, from the root on.

    Each pass looks twice as many turns ahead as the one before, so a long
    beginning that very many conversations share takes few passes.
    """
    n_turns = F.size("path")
    waiting, settled, ahead = sequences.select("sequence", "path", F.lit(0).alias("head")), None, 1
    while True:
        levels = waiting.select("sequence", "path", n_turns.alias("n"), F.explode(F.sequence("head", F.least(n_turns, F.col("head") + ahead - 1))).alias("level"))
        places = levels.select("sequence", "n", "level", _place("path", F.col("level")).alias("place"))
        full = cut_lineage(places.groupBy("place").agg(F.count("*").alias("held"), F.sum(F.col("n") - F.col("level") + 1).alias("turns")).where(f"held > 1 and turns > {limit}").select("place"))
        if full.isEmpty():
            rest = waiting.select("sequence", "head")
            return sequences.join(settled.union(rest) if settled else rest, "sequence")
        passed = join_broadcast(places, full, "place").groupBy("sequence").agg(F.count("*").cast("int").alias("passed"))
        moved = cut_lineage(waiting.join(passed, "sequence", "left").withColumn("passed", F.coalesce("passed", F.lit(0))).withColumn("head", F.col("head") + F.col("passed")))
        on = (F.col("passed") == ahead) & (F.col("head") <= n_turns)
        done = moved.where(~on).select("sequence", "head")
        settled = settled.union(done) if settled else done
        waiting, ahead = moved.where(on).drop("passed"), 2 * ahead


def sweep(rows: list[tuple[bytes, list[bytes], list[int], int, int]], head: int) -> list[list]:
    """Nodes of one container, parents before children, from its conversations in the order of their paths.

    A row is (sequence, path, text sizes, conversations, smallest id).  A node is
    [parent's place in the list, depth, smallest id, conversations, children,
    leaves, saved bytes, bytes of its last text, sequence that ends there].
    """
    nodes, line, before = [], [], None
    for sequence, path, sizes, n, first in rows:
        level = head
        if before is not None:
            while level < min(len(path), len(before)) and path[level] == before[level]:
                level += 1
            del line[level - head + 1 :]
            level += 1
        for depth in range(level, len(path) + 1):
            nodes.append([line[-1] if line else -1, depth, first, 0, 0, 0, 0, sizes[depth - 1] if depth else 0, None])
            line.append(len(nodes) - 1)
        nodes[line[-1]][3], nodes[line[-1]][8] = n, sequence
        before = path
    for node in reversed(nodes):
        parent, _, first, n, children, leaves, _, size, _ = node
        node[5] = leaves or 1
        node[6] += (n - 1) * size
        if parent >= 0:
            up = nodes[parent]
            up[2], up[3], up[4], up[5], up[6] = min(up[2], first), up[3] + n, up[4] + 1, up[5] + node[5], up[6] + node[6]
    return nodes


def _sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each container; ``above`` is the head that a container hangs on."""

    def made(rows: list, head: int) -> pa.RecordBatch:
        nodes = sweep(rows, head)
        columns = list(zip(*nodes, strict=True))
        parents = [nodes[p][2] if p >= 0 else None for p in columns[0]]
        above = [None] * len(nodes)
        if head:
            above[0] = rows[0][1][head - 2] if head > 1 else ROOT
        values = [columns[2], columns[1], parents, columns[3], columns[4], columns[5], columns[6]]
        return pa.RecordBatch.from_arrays(
            [*(pa.array(v, pa.int64()) for v in values), pa.array(columns[8], pa.binary()), pa.array(above, pa.binary())],
            names=[*NODE_COLUMNS, "sequence", "above"],
        )

    rows, at = [], None
    for batch in batches:
        for place, head, *row in zip(*(batch.column(c).to_pylist() for c in ("place", "head", "sequence", "path", "sizes", "n", "first")), strict=True):
            if rows and (head, place) != at:
                yield made(rows, at[0])
                rows = []
            rows.append(row)
            at = head, place
    if rows:
        yield made(rows, at[0])


def _heads(containers: DataFrame, sequences: DataFrame) -> DataFrame:
    """Nodes for the places that have burst, from the containers below them and the conversations that end there."""
    held = sequences.select(F.col("first").alias("conv_id"), "path", "sizes", "head")
    none = F.lit(0).cast("long")
    ended = sequences.where(F.col("head") > F.size("path")).select("first", "path", "sizes", "head", "n", none.alias("leaves"), none.alias("saved"))
    below = containers.select("conv_id", F.col("n_convs").alias("n"), F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved")).join(held, "conv_id")
    lines = below.select(F.col("conv_id").alias("first"), "path", "sizes", "head", "n", "leaves", "saved").union(ended)
    levels = lines.select("*", F.explode(F.sequence(F.lit(0), F.col("head") - 1)).alias("depth"))
    n_turns, depth = F.size("path"), F.col("depth")
    steps = levels.select(
        "first", "n", "leaves", "saved", "depth", _place("path", depth).alias("place"),
        F.when(depth > 0, F.try_element_at("sizes", depth)).otherwise(0).alias("size"),
        F.when(depth < n_turns, F.try_element_at("path", depth + 1)).alias("child"),
        ((depth == n_turns) & (F.col("head") > n_turns)).alias("ends"),
    )
    heads = cut_lineage(
        steps.groupBy("place", "depth", "size").agg(
            F.min("first").alias("conv_id"), F.sum("n").alias("n_convs"), F.count_distinct("child").alias("n_children"),
            F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved"), F.bool_or("ends").alias("ends"),
        )
    )
    # What a head's own text saves counts for every head above it as well.
    own = heads.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("own")).join(held, "conv_id")
    own = own.select("own", "path", F.explode(F.sequence(F.lit(0), "depth")).alias("up")).select("own", _place("path", F.col("up")).alias("place"))
    total = own.groupBy("place").agg(F.sum("own").alias("own"))
    above = F.when(depth > 0, _place("path", depth - 1)).alias("above")
    return heads.join(total, "place").join(held, "conv_id").select(
        "place", "conv_id", depth.cast("long").alias("depth"), "n_convs", "n_children", "n_leaves", (F.col("saved") + F.col("own")).alias("saved_tokens"),
        F.when(F.col("ends"), F.col("place")).alias("sequence"), above,
    )


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, ids = batch.column("sequence").to_pylist(), batch.column("id").to_pylist()
        cuts = [k for k in range(len(keys)) if not k or keys[k] != keys[k - 1]] + [len(keys)]
        runs = list(zip(cuts[:-1], cuts[1:], strict=True))
        yield pa.RecordBatch.from_arrays(
            [pa.array([keys[a] for a, _ in runs], pa.binary()), pa.array([ids[a] for a, _ in runs], pa.int64()), pa.array([",".join(map(str, ids[a:b])) for a, b in runs])],
            names=["sequence", "id", "ids"],
        )


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at, total = None, None
    for batch in batches:
        keys, digests = [], []
        for key, ids in zip(batch.column("sequence").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if key == at:
                total.update(b"," + ids.encode())
                continue
            if total:
                keys.append(at)
                digests.append(total.hexdigest())
            at, total = key, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], names=["sequence", "ends_sha256"])
    if total:
        yield pa.RecordBatch.from_arrays([pa.array([at], pa.binary()), pa.array([total.hexdigest()])], names=["sequence", "ends_sha256"])


def member_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of each sequence's ids, ascending and joined by commas.

    Ids are sorted and joined over all tasks, also those of one very common
    sequence; only the finished text is read through in one task.
    """
    joined = members.orderBy("sequence", "id").mapInArrow(_join_ids, "sequence binary, id long, ids string")
    return joined.repartition("sequence").sortWithinPartitions("sequence", "id").mapInArrow(_hash_ids, "sequence binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """The trie of all conversations: a row for each distinct beginning, from the one without turns on.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``;
    other columns are ignored.  Turns are taken in the order of ``turn``, null
    first; equal ones in an order that depends on their role and text alone.  A
    null role or text is an empty one, repeated rows are turns of their own, and
    rows without ``conv_id`` are left out.  ``conversations`` names further
    ``conv_id``s, which have no turns unless ``turns`` has some.  No
    conversations give no rows.

    Each row is a node: ``conv_id``, its smallest conversation, and ``depth``, its
    number of turns, name it; ``parent_conv_id`` names its parent.  ``n_convs``
    conversations begin with it; it has ``n_children``, and ``n_leaves`` childless
    nodes in its subtree.  ``saved_tokens`` are the UTF-8 bytes that the subtree's
    texts take less when each is stored once.  ``ends_sha256`` is a digest of the
    conversations that end there.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.substring(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256), 1, 2 * KEY_BYTES))
    rows = turns.select(F.col("conv_id").cast("long").alias("id"), F.struct(F.col("turn"), key.alias("key"), F.octet_length(text).cast("long").alias("size")).alias("t"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None)))
    whole = rows.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    members = cut_lineage(whole.mapInArrow(_paths, "id long, sequence binary, path array<binary>, sizes array<long>"))

    distinct = members.groupBy("sequence").agg(F.count("*").alias("n"), F.min("id").alias("first"), F.any_value("path").alias("path"), F.any_value("sizes").alias("sizes"))
    sequences = cut_lineage(burst(cut_lineage(distinct), container_turns))
    open_ = sequences.where(F.col("head") <= F.size("path")).withColumn("place", _place("path", F.col("head")))
    swept = open_.repartition("place").sortWithinPartitions("head", "place", "path").mapInArrow(_sweep_containers, f"{', '.join(f'{c} long' for c in NODE_COLUMNS)}, sequence binary, above binary")
    swept = cut_lineage(swept)

    columns = [*NODE_COLUMNS, "sequence"]
    heads = cut_lineage(_heads(swept.where("above is not null"), sequences))
    names = heads.select(F.col("place").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    hung = heads.drop("place").unionByName(swept.where("above is not null").drop("parent_conv_id"))
    root = heads.where("above is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    nodes = swept.where("above is null").select(*columns).union(join_broadcast(hung, names, "above").select(*columns)).union(root.select(*columns))

    ended = nodes.where("sequence is not null").join(member_digests(members.select("sequence", "id")), "sequence")
    inner = nodes.where("sequence is null").withColumn("ends_sha256", F.sha2(F.lit(""), 256))
    return ended.select(*NODE_COLUMNS, "ends_sha256").union(inner.select(*NODE_COLUMNS, "ends_sha256"))
