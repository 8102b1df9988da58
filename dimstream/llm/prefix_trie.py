"""A trie of conversations: which beginnings they share, turn by turn.

A node stands for a sequence of turns, named by a hash that goes on from the
hash of the sequence without its last turn.  Every task puts the conversations
it reads into z-fast tries of its own: only nodes where conversations part or
end are kept, in a table under the hash of the depth in their edge that is
divisible by the highest power of two.  A conversation's way through the trie
is found by binary search over such depths, with a few lookups however long
it is.  A full trie is written out with its edges expanded to one row a node, and
Spark adds up the rows of one node from all tries, so a beginning that very
many conversations share is one row from each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstream.llm.storage import stored
from dimstream.llm.words import word_count

#: A task's trie is written out when the conversations that it holds on to
#: have so many turns.
TRIE_TURNS = 1 << 18
#: Hash of the empty sequence.
ROOT = bytes(16)


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``hashes`` of its first 0,
    1, 2, ... turns and ``words`` in the last of them (0 for none).

    ``turns`` and ``conversations`` are as for :func:`prefix_nodes`."""
    ids = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select(
        "conv_id", F.lit(True).alias("is_turn"), "turn",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")], word_count(F.col("text")).alias("words"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("is_turn")).distinct(), allowMissingColumns=True)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "is_turn", "role", "text", "words")]))
        for conv_id, own in groupby(rows, key=lambda r: r[0]):
            hashes, words = [ROOT], [0]
            for _, is_turn, role, text, n in own:
                if is_turn:
                    turn = b"%d:%s%s" % (len(role.encode()), role.encode(), text.encode())
                    hashes.append(hashlib.blake2b(turn, digest_size=16, key=hashes[-1]).digest())
                    words.append(n)
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([conv_id], id_type), "hashes": [hashes], "words": [words]})

    id_type = {"bigint": pa.int64(), "int": pa.int32()}.get(ids, pa.string())
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")
    return ordered.mapInArrow(follow, f"conv_id {ids}, hashes array<binary>, words array<long>")


def fattest(above: int, to: int) -> int:
    """The number in ``above + 1 .. to`` that is divisible by the highest
    power of two."""
    return to & (-1 << ((above ^ to).bit_length() - 1))


class Node:
    """A node where conversations part or end, with the edge above it.

    ``path`` and ``words`` are those of a conversation through the node,
    ``depth`` is the number of its turns and ``parent`` the next such node
    above.  ``count`` and ``least`` are of the conversations that end here."""

    __slots__ = ("path", "words", "depth", "parent", "count", "least")

    def __init__(self, path: list[bytes], words: list[int], depth: int, parent: Node | None) -> None:
        self.path, self.words, self.depth, self.parent = path, words, depth, parent
        self.count, self.least = 0, None

    def handle(self) -> bytes:
        """Where the table of handles has this node."""
        return self.path[fattest(self.parent.depth, self.depth)]


class ZFastTrie:
    """``handles`` has the nodes by the fattest depth of their edges, ``edges``
    by the first turn of their edges."""

    def __init__(self) -> None:
        self.root = Node([ROOT], [0], 0, None)
        self.handles: dict[bytes, Node] = {}
        self.edges: dict[bytes, Node] = {}
        self.turns = 0

    def _exit(self, path: list[bytes]) -> tuple[Node, int]:
        """The node at which, or in whose edge, the path leaves the trie, and
        the number of turns up to there."""
        last = len(path) - 1
        passed, high = self.root, last
        while passed.depth < high:
            at = fattest(passed.depth, high)
            node = self.handles.get(path[at])
            if node is not None and node.depth <= last and node.path[node.depth] == path[node.depth]:
                passed = node
            else:
                high = at - 1
        node = self.edges.get(path[passed.depth + 1]) if passed.depth < last else None
        if node is None:
            return passed, passed.depth
        low, high = passed.depth + 1, min(node.depth, last)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.path[middle] == path[middle] else (low, middle - 1)
        return node, low

    def _link(self, node: Node) -> None:
        self.handles[node.handle()] = self.edges[node.path[node.parent.depth + 1]] = node

    def insert(self, conv_id: object, path: list[bytes], words: list[int]) -> None:
        node, depth = self._exit(path)
        if depth < node.depth:  # split the edge
            del self.handles[node.handle()]
            upper = Node(node.path, node.words, depth, node.parent)
            node.parent = upper
            self._link(upper)
            self._link(node)
            node = upper
        if depth < len(path) - 1:
            node = Node(path, words, len(path) - 1, node)
            self._link(node)
            self.turns += len(path)
        node.count += 1
        node.least = conv_id if node.least is None else min(node.least, conv_id)

    def nodes(self) -> Iterator[tuple]:
        """One row for each node, those within edges too: ``hash``, ``parent``
        (hash), ``depth``, ``words``, ``n_convs`` and ``conv_id``."""
        for node in sorted([self.root, *self.edges.values()], key=lambda n: -n.depth):
            top = -1 if node.parent is None else node.parent.depth
            for depth in range(node.depth, top, -1):
                yield node.path[depth], node.path[depth - 1] if depth else None, depth, node.words[depth], node.count, node.least
            if node.parent is not None:
                node.parent.count += node.count
                node.parent.least = node.least if node.parent.least is None else min(node.parent.least, node.least)


def _nodes(paths: DataFrame) -> DataFrame:
    """The trie's nodes from the tries of all tasks."""
    names = ["hash", "parent", "depth", "words", "n_convs", "conv_id"]
    fields = f"hash binary, parent binary, depth long, words long, n_convs long, conv_id {paths.schema['conv_id'].dataType.simpleString()}"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
            held = []
            for row in trie.nodes():
                held.append(row)
                if len(held) == 10_000:
                    yield as_batch(held)
                    held = []
            if held:
                yield as_batch(held)

        def as_batch(held: list[tuple]) -> pa.RecordBatch:
            columns = dict(zip(names, zip(*held)))
            types = {"hash": pa.binary(), "parent": pa.binary(), "conv_id": id_type}
            return pa.RecordBatch.from_arrays([pa.array(v, types.get(k, pa.int64())) for k, v in columns.items()], names)

        trie, id_type = ZFastTrie(), pa.int64()
        for batch in batches:
            id_type = batch.column("conv_id").type
            for row in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "hashes", "words")]):
                trie.insert(*row)
                if trie.turns > TRIE_TURNS:
                    yield from rows(trie)
                    trie = ZFastTrie()
        if trie.root.count or trie.edges:
            yield from rows(trie)

    one = [F.first(c).alias(c) for c in ("parent", "depth", "words")]
    parts = paths.mapInArrow(build, fields).groupBy("hash")
    return parts.agg(*one, F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))


def _subtree_sums(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """``hash``, ``n_leaves`` and ``saved_tokens`` of each node.

    A node belongs to its smallest conversation, which then owns all nodes
    further down its path too.  So each conversation adds up its own nodes from
    below, and gives the sums to all nodes on its path."""
    steps = paths.select("conv_id", F.posexplode("hashes").alias("depth", "hash"))
    saved = ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    own = nodes.select("conv_id", "depth", saved, F.when(F.col("n_children") == 0, 1).otherwise(0).alias("leaf"))
    owners = nodes.select("conv_id").distinct()
    from_below = "over (partition by conv_id order by depth desc)"
    sums = steps.join(owners, "conv_id", "left_semi").join(own, ["conv_id", "depth"], "left").select(
        "hash", F.expr(f"sum(saved) {from_below}").alias("saved"), F.expr(f"sum(leaf) {from_below}").alias("leaf")
    )
    return sums.groupBy("hash").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def _ends(paths: DataFrame) -> DataFrame:
    """``hash`` and ``ends_sha256`` of each node where conversations end."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*[c.to_pylist() for c in batch.columns]))
        for node, own in groupby(rows, key=lambda r: r[0]):
            ids, comma = hashlib.sha256(), b""
            for _, conv_id in own:
                ids.update(comma + str(conv_id).encode())
                comma = b","
            yield pa.RecordBatch.from_pydict({"hash": pa.array([node], pa.binary()), "ends_sha256": [ids.hexdigest()]})

    ends = paths.select(F.element_at("hashes", -1).alias("hash"), "conv_id")
    return ends.repartition("hash").sortWithinPartitions("hash", "conv_id").mapInArrow(digest, "hash binary, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text), the
    empty one too: ``conv_id`` (the smallest conversation that begins so),
    ``depth`` (turns), ``parent_conv_id`` (that of the node above), ``n_convs``
    (conversations that begin so), ``n_children``, ``n_leaves`` (nodes without
    children in the subtree, itself included), ``saved_tokens`` (words that need
    no second pass if shared beginnings are read once, over the subtree) and
    ``ends_sha256`` (digest of the ids of the conversations that end here, in
    order, with commas between).

    ``turns`` has columns ``conv_id``, ``turn``, ``role`` and ``text``; others
    are not read.  ``conversations`` adds the ``conv_id`` of conversations that
    may have no turns.  Turns come in order of ``turn``, null first, then role
    and text, so ties and repeated rows have a fixed place.  Null roles and texts
    count as empty; rows without a ``conv_id`` are left out.  Empty tables give
    no rows.

    The hashes of one conversation's turns must fit in a task.  The digest of
    a node reads the ids one after the other, in one task however many they are.
    """
    if conversations is not None:
        conversations = conversations.where("conv_id is not null")
    paths = stored(turn_paths(turns.where("conv_id is not null"), conversations), "turn_paths")
    found = stored(_nodes(paths), "trie_nodes")
    children = found.groupBy(F.col("parent").alias("hash")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(found.join(children, "hash", "left").fillna(0, "n_children"), "trie_nodes")
    parents = nodes.select(F.col("hash").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    no_ends = F.lit(hashlib.sha256().hexdigest())
    rows = nodes.join(_subtree_sums(paths, nodes), "hash").join(_ends(paths), "hash", "left")
    return stored(rows, "trie_nodes").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", no_ends).alias("ends_sha256"),
    )
