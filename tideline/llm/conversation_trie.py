"""A trie of conversation prefixes, with totals of every subtree by centroid decomposition.

Conversations that begin with the same turns share the nodes of these turns.  The smallest conversation id below a
node owns it, so each conversation owns the lower end of its own path, and (owner, depth) names a node.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.mixing import word_count
from tideline.llm.store import stored

# Least size of the parts into which the forest is cut; larger forests have parts of about the square root of their size.
PART_TURNS = 1 << 16
# Conversation ids that are joined to one string before they are hashed in order.
ID_BLOCK = 4096
ORDER = ["turn", "role", "text_a", "text_b"]


def digested(turns: DataFrame) -> DataFrame:
    """Turns with two hashes and the number of words in place of their text; null role or text counts as empty."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    return turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"),
        F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b"), word_count(text).cast("long").alias("words"))


def numbered(turns: DataFrame) -> DataFrame:
    """Digested turns with ``place`` in their conversation (from 1, null turns first) and ``rest``, the turns after it.

    Ranges of sorted rows are numbered on their own, so that one conversation may hold any number of turns; only
    those that a border cuts, at most one per range, carry numbers over.  ``part`` is the range.
    """
    ranges = stored(turns.repartitionByRange("conv_id", *ORDER).withColumn("part", F.spark_partition_id()), "turns")
    inside, later = Window.partitionBy("part", "conv_id"), Window.partitionBy("conv_id").orderBy("part")
    cut = ranges.groupBy("conv_id", "part").agg(F.count("*").alias("n")).select(
        "conv_id", "part", F.sum("n").over(later.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.sum("n").over(later.rowsBetween(1, Window.unboundedFollowing)).alias("after")).filter("before is not null or after is not null")
    return ranges.join(F.broadcast(cut), ["conv_id", "part"], "left").withColumn(
        "local", F.row_number().over(inside.orderBy(*ORDER))).withColumn("size", F.count("*").over(inside)).select(
        *turns.columns, "part", (F.col("local") + F.coalesce("before", F.lit(0))).alias("place"),
        (F.col("size") - F.col("local") + F.coalesce("after", F.lit(0))).alias("rest"))


def prefixes(turns: DataFrame) -> DataFrame:
    """Numbered turns with hashes ``a`` and ``b`` of all turns up to each, and ``before_a`` and ``before_b`` without it.

    A prefix is hashed as the exclusive or of its turns' hashes, each taken together with its place.
    """
    kinds = ["role", "text_a", "text_b"]
    placed = numbered(turns).withColumn("own_a", F.xxhash64("place", *kinds)).withColumn("own_b", F.xxhash64(F.lit(2), *kinds, "place"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cut = placed.groupBy("conv_id", "part").agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b")).select(
        "conv_id", "part", F.bit_xor("a").over(earlier).alias("carry_a"), F.bit_xor("b").over(earlier).alias("carry_b")).filter("carry_a is not null")
    so_far = Window.partitionBy("part", "conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    out = placed.join(F.broadcast(cut), ["conv_id", "part"], "left")
    for k in "ab":
        out = out.withColumn(k, F.bit_xor(f"own_{k}").over(so_far).bitwiseXOR(F.coalesce(f"carry_{k}", F.lit(0))))
        out = out.withColumn(f"before_{k}", F.col(k).bitwiseXOR(F.col(f"own_{k}")))
    return out.select("conv_id", F.col("place").cast("long").alias("depth"), "rest", "words", "a", "b", "before_a", "before_b")


def subtree_sums(parents: list[int], values: list[list[int]]) -> list[list[int]]:
    """For each node of a forest, the sums of ``values`` over its subtree; parents (-1: none) come before their children.

    A component is split at its centroid, the deepest node with more than half of the component below it.  What
    lies below the centroid is summed once and added to every node from there to the top; the pieces around the
    centroid are then components of their own, each at most half as large.
    """
    home, size = [-1] * len(parents), [0] * len(parents)
    totals = [[0] * len(parents) for _ in values]
    waiting: list[list[int]] = []

    def settle(nodes: list[int], without: int) -> None:
        """Put ``nodes`` in the component of their parent, or in a new one below ``without`` or at a top."""
        top = nodes[0]
        for v in nodes:
            if v == without:
                continue
            if v == top or parents[v] in (-1, without):
                home[v] = len(waiting)
                waiting.append([])
            else:
                home[v] = home[parents[v]]
            waiting[home[v]].append(v)

    if parents:
        settle(list(range(len(parents))), -1)
    done = 0
    while done < len(waiting):
        part, waiting[done] = waiting[done], []
        top, below = part[0], {v: [column[v] for column in values] for v in part}
        for v in part:
            size[v] = 1
        for v in reversed(part[1:]):
            size[parents[v]] += size[v]
            below[parents[v]] = [x + y for x, y in zip(below[parents[v]], below[v])]
        centroid = next(v for v in reversed(part) if 2 * size[v] > len(part))
        v = centroid
        while True:
            for total, x in zip(totals, below[centroid]):
                total[v] += x
            if v == top:
                break
            v = parents[v]
        if len(part) > 1:
            settle(part, centroid)
        done += 1
    return totals


def whole_parts(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of whole groups from batches whose rows come sorted by ``keys``."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        if not len(table):
            continue
        last, start = [table[k][-1] for k in keys], len(table) - 1
        group = list(zip(*(table[k].to_pylist() for k in keys)))
        while start and group[start - 1] == group[-1]:
            start -= 1
        if start:
            yield table.slice(0, start)
        rest = table.slice(start)
    if rest is not None and len(rest):
        yield rest


def summed(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Rows of a forest (``conv_id``, ``depth``, ``parent_conv_id``) with ``values`` summed over subtrees within each group of ``keys``."""
    names = rows.columns

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_parts(batches, keys):
            columns = {c: table[c].to_pylist() for c in {*keys, *values, "conv_id", "depth", "parent_conv_id", "parent_depth"}}
            groups = list(zip(*(columns[k] for k in keys)))
            number = {node: i for i, node in enumerate(zip(groups, columns["conv_id"], columns["depth"]))}
            parents = [number.get(node, -1) for node in zip(groups, columns["parent_conv_id"], columns["parent_depth"])]
            found = dict(zip(values, subtree_sums(parents, [columns[v] for v in values])))
            yield from pa.table([pa.array(found[c], pa.int64()) if c in found else table[c] for c in names], names).to_batches()

    return rows.repartition(*keys).sortWithinPartitions(*keys, "depth").mapInArrow(sums, rows.schema)


def in_parts(nodes: DataFrame, most: int) -> DataFrame:
    """Nodes with ``part`` (an owner) and ``level``, which name a connected part of the forest with at most 2 x ``most`` nodes.

    A node's ``weight`` is the number of turns below and at it, repeats counted, so it is known before any roll-up.
    Neighbours whose weights lie between the same multiples of ``most`` are in one part.  Only a part at level 0 may
    branch into many nodes, and all of those weigh less than ``most``; there are about 4 x total weight / ``most`` others.
    """
    level = lambda weight: F.floor(F.col(weight) / most)
    levelled = nodes.withColumn("level", level("weight")).withColumn("up", F.struct("parent_conv_id", level("parent_weight").alias("level")))
    runs = levelled.groupBy("conv_id", "level").agg(F.min_by("up", "depth").alias("up")).select(
        "conv_id", "level", F.when(F.col("up.level") == F.col("level"), F.col("up.parent_conv_id")).otherwise(F.col("conv_id")).alias("part"))
    while True:  # each run of an owner's nodes takes over the part of the run above it; the distance doubles every time
        runs = stored(runs, "runs")
        above = runs.select(F.col("conv_id").alias("part"), "level", F.col("part").alias("next"))
        moved = runs.join(above, ["part", "level"])
        if moved.filter("next <> part").isEmpty():
            return levelled.drop("up").join(runs, ["conv_id", "level"])
        runs = moved.select("conv_id", "level", F.col("next").alias("part"))


def with_subtree_sums(nodes: DataFrame, values: list[str], most: int) -> DataFrame:
    """Nodes with ``values`` summed over their subtrees.

    The forest is cut into parts of bounded size.  Their totals form a smaller forest, which one task rolls up: it
    has about four times total weight / ``most`` nodes.  What hangs below a part is then added where it is attached,
    and every part is rolled up in a task of its own.
    """
    parts = stored(in_parts(nodes, most), "parts")
    tops = parts.filter("parent_weight is null or floor(parent_weight / {0}) <> level".format(most))
    tops = tops.select("part", "level", "depth", "parent_conv_id", "parent_depth")
    totals = parts.groupBy("part", "level").agg(*(F.sum(v).alias(v) for v in values)).join(tops, ["part", "level"])
    onto = ["parent_conv_id", "parent_depth"]
    light = totals.filter("level = 0").groupBy(*onto).agg(*(F.sum(v).alias(v) for v in values))
    # The upper parts, as nodes named by owner and depth of their tops.
    place = parts.filter("level > 0").select(F.col("conv_id").alias("parent_conv_id"), F.col("depth").alias("parent_depth"), F.col("part").alias("up_part"), F.col("level").alias("up_level"))
    hanging = light.join(place, onto).groupBy(F.col("up_part").alias("part"), F.col("up_level").alias("level")).agg(*(F.sum(v).alias(f"more_{v}") for v in values))
    heads = tops.select(F.col("part").alias("up_part"), F.col("level").alias("up_level"), F.col("depth").alias("up_depth"))
    upper = totals.filter("level > 0").join(hanging, ["part", "level"], "left").join(place, onto, "left").join(heads, ["up_part", "up_level"], "left")
    forest = upper.select(F.lit(0).alias("all"), F.col("part").alias("conv_id"), "depth", F.col("up_part").alias("parent_conv_id"), F.col("up_depth").alias("parent_depth"),
                          *(F.col(v) + F.coalesce(f"more_{v}", F.lit(0)) for v in values)).toDF("all", "conv_id", "depth", *onto, *values)
    full = summed(forest, ["all"], values).select("conv_id", "depth", *values)
    attached = full.join(tops.select(F.col("part").alias("conv_id"), "depth", *onto), ["conv_id", "depth"]).select(*onto, *values)
    added = light.select(*onto, *values).union(attached).filter("parent_conv_id is not null").groupBy(*onto).agg(*(F.sum(v).alias(f"more_{v}") for v in values))
    added = added.withColumnsRenamed({"parent_conv_id": "conv_id", "parent_depth": "depth"})
    joined = parts.join(added, ["conv_id", "depth"], "left")
    for v in values:
        joined = joined.withColumn(v, F.col(v) + F.coalesce(f"more_{v}", F.lit(0)))
    return summed(joined.drop(*(f"more_{v}" for v in values)), ["part", "level"], values)


def ends_digest(ends: DataFrame) -> DataFrame:
    """For each node (``depth``, ``a``, ``b``) the SHA-256 of the ids in ``conv_id``, ascending and joined by commas."""
    node = ["depth", "a", "b"]
    blocks = ends.groupBy(*node, F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in done], pa.string() if k == 3 else pa.int64()) for k in range(4)], [*node, "ends_sha256"])

        last, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*node, "ids"))):
                if key == last:
                    state.update(b",")
                else:
                    done += [(*last, state.hexdigest())] if last else []
                    last, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield rows(done)
        if last:
            yield rows([(*last, state.hexdigest())])

    return blocks.repartition(*node).sortWithinPartitions(*node, "block").mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")


def trie_of(turns: DataFrame, conversations: DataFrame | None = None, part_turns: int = PART_TURNS) -> DataFrame:
    """The trie of digested turns; see ``conversation_trie``."""
    path = stored(prefixes(turns), "prefixes")
    ids = path.select("conv_id") if conversations is None else conversations.select(F.col("conv_id").cast("long").alias("conv_id")).union(path.select("conv_id"))
    ids = ids.filter("conv_id is not null").distinct()
    nothing = F.lit(0).cast("long")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").crossJoin(path.agg(F.count("*").alias("turns"))).select(
        nothing.alias("depth"), nothing.alias("a"), nothing.alias("b"), "conv_id", "n_convs", (F.col("n_convs") + F.col("turns")).alias("weight"),
        nothing.alias("words"), F.lit(None).cast("long").alias("before_a"), F.lit(None).cast("long").alias("before_b"))
    nodes = path.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum(F.col("rest") + 1).alias("weight"),
        *(F.first(c).alias(c) for c in ("words", "before_a", "before_b"))).union(root)
    nodes = stored(nodes, "nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("before_a"), F.col("b").alias("before_b"),
                         F.col("conv_id").alias("parent_conv_id"), F.col("depth").alias("parent_depth"), F.col("weight").alias("parent_weight"))
    linked = stored(nodes.join(above, ["depth", "before_a", "before_b"], "left"), "linked")
    children = linked.groupBy(F.col("parent_conv_id").alias("conv_id"), F.col("parent_depth").alias("depth")).agg(F.count("*").alias("n_children"))
    started = path.groupBy("conv_id").agg(F.lit(1))
    ends = path.filter("rest = 0").select("depth", "a", "b", "conv_id").union(
        ids.join(started, "conv_id", "left_anti").select(nothing, nothing, nothing, "conv_id"))
    counted = linked.join(children, ["conv_id", "depth"], "left").join(ends_digest(ends), ["depth", "a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "parent_depth", "weight", "parent_weight", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    turns_in_all = nodes.filter("depth = 0").select("weight").first()
    most = max(part_turns, math.isqrt(turns_in_all[0] if turns_in_all else 0))
    return with_subtree_sums(counted, ["n_leaves", "saved_tokens"], most).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), from the textless root at depth 0.

    ``conv_id`` is the smallest conversation that starts with the sequence and, with ``depth``, names the node;
    ``parent_conv_id`` is that of the sequence without its last turn.  ``n_convs`` counts the conversations that start
    with it, ``n_children`` its continuations by one turn, ``n_leaves`` the nodes of its subtree without a child, and
    ``saved_tokens`` the words that need no second storage in its subtree: the words of each node's last turn, for all
    conversations but one.  ``ends_sha256`` is a digest of the ids that end there, in ascending order.

    Turns count in the order of ``turn`` (null first), then role and text hash; repeated rows are turns of their own.
    Null role or text is empty; rows without ``conv_id`` are left out.  ``conversations`` may name further ids that
    have no turns; these end at the root.  Without any conversation there is no node.
    """
    return trie_of(digested(turns), conversations, part_turns)
