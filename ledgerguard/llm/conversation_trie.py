"""A trie over conversations: which beginnings do they share, and what would sharing them save?

Conversations are sorted by their turns and cut into shards.  Each shard encodes
its part of the trie as balanced parentheses: a node opens one, its subtree
follows, and it closes.  The height of the parentheses, with the least height of
every block of them, tells where a node closes; everything about a subtree is
then a difference of two running totals.  Only the beginnings of a shard's first
and last conversation can continue in other shards.  These spines, a few rows a
shard, are merged into one small trie in the same form.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerguard.llm.storage import store

#: A shard is closed once it has so many nodes, which bounds the memory of a task.
SHARD_NODES = 1 << 19
#: Equal conversations are gathered in groups whose numbers span this much, so no group is unbounded.
GATHER = 1 << 16
#: Hexadecimal digits that identify a turn.
TURN = 32
BLOCK = 64
_UNSEEN = np.iinfo(np.int64).max
_NO_ENDS = hashlib.sha256().hexdigest()
_NODES = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("key", "above", "ends_sha256")]
    + [T.StructField("spine", T.BooleanType())]
    + [T.StructField(c, T.LongType()) for c in (
        "shard", "rank", "depth", "words", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )]
)
_RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def gather_turns(turns: DataFrame) -> DataFrame:
    """Rows of turns as one row per conversation: ``conv_id`` and its ``turns``, each a role and a text.

    Turns go by ``turn`` (NULL first), then role and text; repeated rows count as
    turns of their own.  A NULL role or text is empty.  Rows without a
    ``conv_id`` belong to no conversation and are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return chats.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def find_close(height: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """For each opening parenthesis, where the one that closes it stands.

    ``height`` is the number of open ones after each parenthesis.  The partner is
    the next place with a lower height: first looked for in the same block,
    then among the least heights of ever larger groups of blocks.
    """
    target, padding = height[opens] - 1, -len(height) % BLOCK
    blocks = np.pad(height, (0, padding), constant_values=len(height)).reshape(-1, BLOCK)
    close = np.full(len(opens), -1)

    def search(which: np.ndarray, block: np.ndarray, after: np.ndarray) -> None:
        for some in np.array_split(np.arange(len(which)), len(which) // 100_000 + 1):
            hit = (blocks[block[some]] <= target[which[some], None]) & (np.arange(BLOCK) > after[some, None])
            found = hit.any(axis=1)
            close[which[some][found]] = block[some][found] * BLOCK + hit[found].argmax(axis=1)

    search(np.arange(len(opens)), opens // BLOCK, opens % BLOCK)
    levels = [blocks.min(axis=1)]
    while len(levels[-1]) > 1:
        level = np.pad(levels[-1], (0, len(levels[-1]) % 2), constant_values=len(height))
        levels[-1] = level
        levels.append(level.reshape(-1, 2).min(axis=1))
    left = np.flatnonzero(close < 0)
    at, turned = opens[left] // BLOCK, np.full(len(left), -1)
    for k, level in enumerate(levels[:-1]):  # up, until the group to the right goes low enough
        right = (turned < 0) & (at % 2 == 0) & (level[np.minimum(at | 1, len(level) - 1)] <= target[left])
        at[right] += 1
        turned[right] = k
        at[turned < 0] //= 2
    for k in range(len(levels) - 2, 0, -1):  # and down again to its first block that does
        going = turned >= k
        at[going] *= 2
        at[going] += levels[k - 1][at[going]] > target[left[going]]
    search(left, at, np.full(len(left), -1))
    return close


class _Shard:
    """Nodes in the order in which they open, with what is known of each besides its children here."""

    def __init__(self):
        self.parentheses, self.stack, self.keys = bytearray(), [], []
        self.columns = {c: [] for c in ("words", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")}

    def __len__(self):
        return len(self.keys)

    def open(self, depth: int, key: str, words: int) -> int:
        """Close what is open at ``depth`` and below it, and open a node there."""
        self.parentheses += b"\0" * (len(self.stack) - depth) + b"\1"
        del self.stack[depth:]
        self.stack.append(len(self))
        self.keys.append(key)
        for name, empty in zip(self.columns, (words, _UNSEEN, 0, 0, 0, 0, _NO_ENDS)):
            self.columns[name].append(empty)
        return self.stack[-1]

    def total(self) -> dict[str, np.ndarray]:
        """Close everything and sum up the subtrees."""
        marks = np.frombuffer(bytes(self.parentheses + b"\0" * len(self.stack)), np.uint8)
        own = {c: np.array(v, object if c == "ends_sha256" else np.int64) for c, v in self.columns.items()}
        height = np.cumsum(marks.astype(np.int64) * 2 - 1)
        opens = np.flatnonzero(marks)
        rank = np.arange(len(opens))
        after = rank + (find_close(height, opens) - opens + 1) // 2

        def below(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values)])
            return sums[after] - sums[rank]

        depth = height[opens] - 1
        by_depth = np.argsort(depth, kind="stable")
        places = depth[by_depth] * len(rank) + by_depth
        parent = np.where(depth > 0, by_depth[np.searchsorted(places, (depth - 1) * len(rank) + rank) - 1], -1)
        n_convs = below(own["n_convs"])
        pair = (marks[opens + 1] == 0) & (own["n_children"] == 0)
        smallest = own["conv_id"].copy()
        for level in reversed(np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)[1:]):
            np.minimum.at(smallest, parent[level], smallest[level])
        return own | {
            "depth": depth,
            "parent": parent,
            "conv_id": smallest,
            "n_convs": n_convs,
            "n_children": own["n_children"] + np.bincount(parent[1:], minlength=len(rank)),
            "n_leaves": below(own["n_leaves"] + pair),
            "saved_tokens": below(own["saved_tokens"] + (n_convs - 1) * own["words"]),
        }


def _rows(columns: dict, picked: np.ndarray) -> pa.RecordBatch:
    schema = to_arrow_schema(_NODES)
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name][picked], f.type, from_pandas=True) if f.name in columns else pa.nulls(len(picked), f.type)
         for f in schema],
        schema=schema,
    )


def _finish(shard: _Shard, path: str, first_depth: int, number: int) -> pa.RecordBatch:
    """The shard's nodes; those on its spines hold only what lies outside the spines."""
    whole, own, n = shard.total(), shard.columns, len(shard)
    spine = np.zeros(n, bool)
    spine[: first_depth + 1] = spine[shard.stack] = True
    parent = whole["parent"]
    complete = np.flatnonzero(~spine)
    hanging = complete[spine[parent[complete]]]
    for name in ("n_convs", "n_leaves", "saved_tokens"):
        partial = np.array(own[name], np.int64)
        np.add.at(partial, parent[hanging], whole[name][hanging])
        whole[name][spine] = partial[spine]
    whole["n_children"][spine] = np.bincount(parent[hanging], minlength=n)[spine]
    smallest = np.array(own["conv_id"], np.int64)
    np.minimum.at(smallest, parent[hanging], whole["conv_id"][hanging])
    whole["conv_id"][spine] = smallest[spine]
    keys = np.full(n, None, object)
    for ranks, turns in ((range(first_depth + 1), shard.first), (shard.stack, path)):
        so_far = hashlib.blake2b(digest_size=16)
        for depth, rank in enumerate(ranks):
            so_far.update(turns[(depth - 1) * TURN : depth * TURN].encode() if depth else b"")
            keys[rank] = so_far.copy().hexdigest()
    above = np.full(n, None, object)
    above[hanging] = keys[parent[hanging]]
    inside = np.where(spine | spine[parent], None, whole["conv_id"][parent].astype(object))
    return _rows(
        whole | {"shard": np.full(n, number), "rank": np.arange(n), "spine": spine, "key": keys, "above": above, "parent_conv_id": inside},
        np.arange(n),
    )


def _encoder(shard_nodes: int):
    """Builds shards from sorted rows of path, words and gathered conversation numbers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, path, ends, node = _Shard(), None, None, None
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for here, words, ids in zip(*(batch[c].to_pylist() for c in ("path", "words", "ids"))):
                if here != path:
                    if path is not None:
                        shard.columns["ends_sha256"][node] = ends.hexdigest()
                        if len(shard) >= shard_nodes:
                            yield _finish(shard, path, len(shard.first) // TURN, number)
                            shard, number = _Shard(), number + 1
                    shared = 0
                    if not len(shard):
                        shard.first, node = here, shard.open(0, "", 0)
                    else:
                        most = min(len(here), len(path))
                        while shared < most and here[shared : shared + TURN] == path[shared : shared + TURN]:
                            shared += TURN
                    for depth in range(shared // TURN + 1, len(here) // TURN + 1):
                        node = shard.open(depth, "", words[depth - 1])
                    path, ends = here, hashlib.sha256()
                    shard.columns["conv_id"][node] = ids[0]
                else:
                    ends.update(b",")
                ends.update(",".join(map(str, ids)).encode())
                shard.columns["n_convs"][node] += len(ids)
        if path is not None:
            shard.columns["ends_sha256"][node] = ends.hexdigest()
            yield _finish(shard, path, len(shard.first) // TURN, number)

    return encode


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One trie of all spines, from their rows in order; rows with equal keys are parts of one node."""
    trie = _Shard()
    for batch in batches:
        for row in batch.to_pylist():
            depth = row["depth"]
            if depth < len(trie.stack) and trie.keys[trie.stack[depth]] == row["key"]:
                node = trie.stack[depth]
            else:
                node = trie.open(depth, row["key"], row["words"])
            own = trie.columns
            own["conv_id"][node] = min(own["conv_id"][node], row["conv_id"])
            for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                own[name][node] += row[name]
            if row["ends_sha256"] != _NO_ENDS:
                own["ends_sha256"][node] = row["ends_sha256"]
    if len(trie):
        whole = trie.total()
        parents = np.where(whole["parent"] < 0, None, whole["conv_id"][whole["parent"]].astype(object))
        yield _rows(whole | {"key": np.array(trie.keys, object), "parent_conv_id": parents}, np.arange(len(trie)))


def _identity(turn: Column) -> Column:
    """Equal for turns with the same role and text only."""
    return F.substring(F.sha2(F.concat(F.length(turn.role).cast("string"), F.lit(":"), turn.role, turn.text), 256), 1, TURN)


def build_trie(chats: DataFrame, shard_nodes: int = SHARD_NODES) -> DataFrame:
    """One row per distinct beginning of the conversations (``conv_id``, ``turns``), the empty one included.

    A node's members are the conversations that start with its ``depth`` turns.
    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (that
    of the node one turn shorter; NULL for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself
    included), ``saved_tokens`` (words that members but one repeat, over its
    subtree) and ``ends_sha256`` (digest of the members with no further turn, as
    ascending numbers joined by commas).

    Each ``conv_id`` must be there once and not NULL.  NULL ``turns`` are none.
    An empty table gives no nodes.  Further columns are ignored.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    paths = chats.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.array_join(F.transform(turns, _identity), "").alias("path"),
        F.transform(turns, lambda t: F.regexp_count(t.text, F.lit(r"[^ \t-\r]+")).cast("long")).alias("words"),
    )
    alike = paths.groupBy("path", F.floor(F.col("conv_id") / GATHER).alias("group")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids"), F.first("words").alias("words")
    )
    ordered = store(alike, "conversation_paths").repartitionByRange("path").sortWithinPartitions("path", "group")
    nodes = store(ordered.select("path", "words", "ids").mapInArrow(_encoder(shard_nodes), _NODES), "conversation_nodes")
    spines = nodes.where("spine").repartition(1).sortWithinPartitions("shard", "rank")
    merged = store(spines.mapInArrow(_merge, _NODES), "conversation_spines")
    complete = nodes.where("not spine")
    tops = merged.select(F.col("key").alias("above"), F.col("conv_id").alias("top"))
    hanging = complete.where("above is not null").join(tops, "above").withColumn("parent_conv_id", F.col("top"))
    parts = (merged, complete.where("above is null"), hanging)
    return parts[0].select(_RESULT).unionByName(parts[1].select(_RESULT)).unionByName(parts[2].select(_RESULT))
