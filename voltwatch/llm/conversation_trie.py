"""The trie of all conversation beginnings, built from sorted neighbours.

Conversations that begin alike could share the work on their common turns. Every distinct
sequence of first turns is a node; this module finds all nodes with the conversations below
them and the text that sharing would save.

Conversations are sorted by their turns. The turns that two neighbours have in common
(their edge) then say everything about the trie. A union-find goes through the edges from the
deepest to the shallowest: whenever components meet, they become the branches of a new node.

Each task does so for its own stretch of the sorted rows. Only nodes on the way to its first
or last conversation may reach into other stretches. The rest is finished and
leaves the task; what hangs off those ways is contracted to one partial node for each depth.
The contracted forests of neighbouring stretches are merged in the same manner, many at a time,
until one is left. Turns travel as 16-byte digests, never as texts.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwatch.operators.enrich import checked_broadcast
from voltwatch.worktables import WorkTable

DIGEST = 16
#: Rows that a task holds before it contracts them.
STRETCH = 50_000
#: Contracted stretches merged by one task.
FAN_IN = 256
#: Conversations with equal turns are listed in pieces of this many possible ids.
ID_BITS = 17
MOST_PARENTS = 1_000_000
NO_ENDS = hashlib.sha256(b"").hexdigest()

_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_ITEM = "turns binary, chars array<long>, n long, least long, children long, leaves long, saved long, ends string, awaited boolean"
_OUT = f"node struct<{_NODE.replace(' ', ': ').replace(',:', ',')}>, own_key binary, parent_key binary, part long, place int, item struct<{_ITEM.replace(' ', ': ').replace(',:', ',')}>"


@dataclass(slots=True)
class Item:
    """A component of neighbouring conversations: the deepest node that they share, and what is below it.

    ``turns`` are the digests from the root to that node, ``chars`` the code points up to each of them.
    ``awaited`` says that branches of this node are finished already and lack only its id.
    """

    turns: bytes
    chars: list[int]
    n: int
    least: int
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None
    awaited: bool = False

    @property
    def top(self) -> int:
        return len(self.turns) // DIGEST


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation's turns in order, as ``digest`` and ``chars`` (code points of the text).

    A null ``role`` or ``text`` counts as empty. Null turn numbers come first; turns with equal
    numbers follow by role, then by the beginning of the text. Repeated rows are
    repeated turns. Rows without a ``conv_id`` belong to no conversation and are left out.
    A conversation takes about 100 bytes per turn in one row, however long its texts are.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(F.col("turn"), role.alias("role"), F.left(text, F.lit(32)).alias("start"), digest.alias("digest"), F.length(text).cast("long").alias("chars"))
    own = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
    return own.select("conv_id", F.transform("_turns", lambda t: F.struct(t["digest"].alias("digest"), t["chars"].alias("chars"))).alias("turns"))


def common_turns(a: bytes, b: bytes) -> int:
    """How many first turns two sequences share."""
    most = min(len(a), len(b)) // DIGEST
    if a[: most * DIGEST] == b[: most * DIGEST]:
        return most
    return bisect_left(range(1, most + 1), True, key=lambda k: a[: k * DIGEST] != b[: k * DIGEST])


def _key(turns: bytes, depth: int) -> bytes:
    return hashlib.md5(turns[: depth * DIGEST]).digest() + depth.to_bytes(4, "little")


class Forest:
    """Merges neighbouring items and collects the nodes that are finished.

    ``whole`` says that there are no conversations besides these, so that everything gets finished.
    Afterwards ``nodes`` holds (node values, own key, parent's key) and ``rest`` the contracted items.
    A parent's key stands where the parent is not finished yet; the parent then gets it as its own key.
    """

    def __init__(self, items: list[Item], whole: bool):
        self.items = items
        self.nodes: list[tuple[tuple, bytes | None, bytes | None]] = []
        edges = [common_turns(a.turns, b.turns) for a, b in zip(items, items[1:])]
        shared = [-1] * len(items) if whole else self._shared_with_the_ends(edges)
        branches = self._merge(edges, shared)
        for item, below, parent in branches:
            self._finish(item, below, parent, None)
        self.rest: list[Item] = []
        at = 0
        while at < len(items):
            self._contract(self.items[self._find(at)], shared[at])
            at = self.end[self._find(at)]

    def _shared_with_the_ends(self, edges: list[int]) -> list[int]:
        """For each item, how many turns it shares with the first or the last one: nodes up there may be unfinished."""
        first, last = [self.items[0].top], [self.items[-1].top]
        for edge in edges:
            first.append(min(first[-1], edge))
        for edge in reversed(edges):
            last.append(min(last[-1], edge))
        return [max(x) for x in zip(first, reversed(last))]

    def _find(self, i: int) -> int:
        while self.group[i] != i:
            self.group[i] = i = self.group[self.group[i]]
        return i

    def _merge(self, edges: list[int], shared: list[int]) -> list[tuple[Item, int, Item]]:
        """Join components along finished edges, deepest first; returns (branch, depth of its parent, parent)."""
        self.group = list(range(len(self.items)))
        self.end = [i + 1 for i in self.group]
        branches = []
        for i in sorted((i for i, edge in enumerate(edges) if edge > shared[i]), key=lambda i: -edges[i]):  # stable: left to right
            left, right = self._find(i), i + 1
            self.items[left] = self._joined(self.items[left], self.items[self._find(right)], edges[i], branches)
            self.end[left] = self.end[right]
            self.group[right] = left
        return branches

    @staticmethod
    def _above(item: Item, depth: int) -> Item:
        """The node at ``depth`` on the way to ``item``, with ``item`` as its only branch."""
        return Item(item.turns[: depth * DIGEST], item.chars, item.n, item.least, 1, max(item.leaves, 1), item.saved)

    def _joined(self, left: Item, right: Item, depth: int, branches: list[tuple[Item, int, Item]]) -> Item:
        """The node at ``depth`` where two neighbouring components meet."""
        node = left
        if left.top > depth:
            node = self._above(left, depth)
            branches.append((left, depth, node))
        if right.top > depth:
            branches.append((right, depth, node))
            node.children += 1
            node.leaves += max(right.leaves, 1)
        else:
            node.children += right.children
            node.leaves += right.leaves
            node.awaited |= right.awaited
        node.n += right.n
        node.least = min(node.least, right.least)
        node.saved += right.saved + (node.chars[depth - 1] if depth else 0)
        node.ends = node.ends or (right.ends if right.top == depth else None)
        return node

    def _finish(self, item: Item, below: int, parent: Item | None, parent_key: bytes | None) -> None:
        """Emit the nodes from just under depth ``below`` down to ``item``: one for each of its last turns."""
        for depth in range(item.top, below, -1):
            last = depth == item.top
            before = item.chars[depth - 2] if depth > 1 else 0
            above = item.least if depth > below + 1 else parent.least if parent else None
            values = (
                item.least, depth, above, item.n, item.children if last else 1, max(item.leaves, 1),
                item.saved - (item.n - 1) * before if depth else item.saved, (last and item.ends) or NO_ENDS,
            )
            self.nodes.append((values, _key(item.turns, depth) if last and item.awaited else None, parent_key if depth == below + 1 else None))

    def _contract(self, item: Item, depth: int) -> None:
        """Finish a component down from ``depth`` and keep the partial node there."""
        if item.top > depth:
            self._finish(item, depth, None, _key(item.turns, depth) if depth >= 0 else None)
            if depth < 0:
                return
            item = self._above(item, depth)
            item.awaited = True
        before = self.rest[-1] if self.rest else None
        if before and before.top == item.top == common_turns(before.turns, item.turns):
            self.rest[-1] = self._joined(before, item, item.top, [])
        else:
            self.rest.append(item)


_NODE_TYPE = pa.struct([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in _NODE.split(", ")])
_ITEM_TYPE = pa.struct(
    [("turns", pa.binary()), ("chars", pa.list_(pa.int64())), *((c, pa.int64()) for c in ("n", "least", "children", "leaves", "saved")), ("ends", pa.string()), ("awaited", pa.bool_())]
)


def _rows(nodes: list[tuple], rest: list[Item], part: int) -> Iterator[pa.RecordBatch]:
    """Finished nodes and contracted items as rows of one table."""
    names = ["node", "own_key", "parent_key", "part", "place", "item"]
    for at in range(0, len(nodes), STRETCH):
        values, own, parents = zip(*nodes[at : at + STRETCH])
        node = pa.StructArray.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*values), _NODE_TYPE)], fields=list(_NODE_TYPE))
        n = len(values)
        yield pa.RecordBatch.from_arrays(
            [node, pa.array(own, pa.binary()), pa.array(parents, pa.binary()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, _ITEM_TYPE)], names
        )
    if rest:
        n = len(rest)
        items = [{f.name: getattr(i, f.name) for f in _ITEM_TYPE} | {"chars": i.chars[: i.top]} for i in rest]
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(n, _NODE_TYPE), pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary()), pa.array([part] * n, pa.int64()), pa.array(range(n), pa.int32()), pa.array(items, _ITEM_TYPE)],
            names,
        )


def _sorted_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[Item]:
    """One item per distinct turn sequence from sorted rows that list its conversations piece by piece."""
    item, digest = None, None
    for row in (r for batch in batches for r in batch.to_pylist()):
        if item and item.turns == row["turns"]:
            digest.update(b",")
            item.n += row["n"]
            item.least = min(item.least, row["least"])
        else:
            if item:
                yield _counted(item, digest)
            item, digest = Item(row["turns"], list(accumulate(row["chars"])), row["n"], row["least"]), hashlib.sha256()
        digest.update(row["ids"].encode())
    if item:
        yield _counted(item, digest)


def _counted(item: Item, digest) -> Item:
    """Copies of a conversation share all of its turns."""
    item.ends = digest.hexdigest()
    item.saved = (item.n - 1) * item.chars[-1] if item.chars else 0
    return item


def _own_stretch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Item] = []
        room = size
        for item in _sorted_contents(batches):
            held.append(item)
            if len(held) >= room:
                forest = Forest(held, whole=False)
                yield from _rows(forest.nodes, [], 0)
                held, room = forest.rest, len(forest.rest) + size
        if held:
            forest = Forest(held, whole=False)
            yield from _rows(forest.nodes, forest.rest, TaskContext.get().partitionId())

    return run


def _merged(whole: bool, fan_in: int):
    def run(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["part"], r["place"]))
        forest = Forest([Item(**r["item"]) for r in rows], whole)
        return pa.Table.from_batches(_rows(forest.nodes, forest.rest, rows[0]["part"] // fan_in))

    return run


def prefix_trie(conversations: DataFrame, stretch: int = STRETCH, fan_in: int = FAN_IN) -> DataFrame:
    """All nodes of the trie of ``conversations`` (``conv_id, turns`` as from ``ordered_turns``, one row each).

    One row per distinct sequence of first turns, the empty one (the root, depth 0) included:
    ``conv_id`` (smallest conversation that begins so), ``depth``, ``parent_conv_id`` (null for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the subtree),
    ``saved_tokens`` (over the subtree, the code points of each node's last turn times the
    conversations but one that share it), ``ends_sha256`` (SHA-256 of the ids, ascending and
    joined by commas, of the conversations that end here). Conversations without turns end at
    the root. Without conversations there are no nodes.
    """
    content = F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), ""))
    listed = (
        conversations.select("conv_id", content.alias("turns"), F.col("turns.chars").alias("chars"), F.shiftright("conv_id", ID_BITS).alias("ids_from"))
        .groupBy("turns", "chars", "ids_from")
        .agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
        .withColumn("ids", F.array_join(F.col("ids").cast("array<string>"), ","))
    )
    # The range depends on the turns alone, so all copies of a conversation meet in one stretch.
    stretches = listed.repartitionByRange("turns").sortWithinPartitions("turns", "ids_from")
    tables = [WorkTable.write(stretches.mapInArrow(_own_stretch(stretch), _OUT), "trie stretches")]
    last = False
    while not last:
        rest = tables[-1].df.where("item is not null")
        parts = rest.agg(F.max("part")).first()[0]
        if parts is None:
            return tables[-1].df.select("node.*")
        last = parts < fan_in
        tables.append(WorkTable.write(rest.groupBy(F.expr(f"part div {fan_in}")).applyInArrow(_merged(last, fan_in), _OUT), "trie stretches"))

    nodes = reduce(DataFrame.union, [t.df.where("node is not null") for t in tables])
    # Few nodes reach over several stretches: at most one per stretch and depth.
    late = nodes.where("own_key is not null").select(F.col("own_key").alias("parent_key"), F.col("node.conv_id").alias("_parent"))
    parents = checked_broadcast(late, MOST_PARENTS, "nodes across stretches")
    known = nodes.join(parents, "parent_key", "left").withColumn("node", F.col("node").withField("parent_conv_id", F.coalesce("_parent", "node.parent_conv_id")))
    return known.select("node.*")
