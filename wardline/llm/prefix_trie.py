"""Build a prefix trie of conversations to find shared prefixes and measure how much text a prefix cache would save.

Each conversation is pivoted into blocks, rows of a few turn-id columns. A single ROLLUP over those columns
aggregates all prefixes, and the grouping id gives the prefix length. A longer conversation spans several blocks,
each keyed by the node at which the previous block ends. Partial aggregation before the shuffle avoids skew, so a
first turn shared by a third of all conversations costs no more than any other.

Subtree totals need no trie traversal. A node's members are the conversations that pass through it, and the member
with the smallest id owns it. The nodes a conversation owns form a suffix of its path, called its branch. A subtree
is thus the union of its members' branches, minus the part of one branch above it, and a second ROLLUP sums the
branches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    grouping_id,
    length,
    lit,
    nvl,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from wardline.llm.corpus import text_or_empty, hash128
from wardline.llm.shuffles import (
    Lookup,
    salted_join,
    with_preceding_totals,
    with_group_aggregate,
)
from wardline.llm.tasks import ship_library
from wardline.operators.ordering import with_row_number
from wardline.sources.workspace import materialize

BLOCK_TURNS = 8
TURNS_PER_TASK = 100_000
# Ids of the conversations that end at a node are collected in lists of at most 65,536.
ID_LIST_BITS = 16
DIGESTS_PER_BATCH = 10_000

_HASH_FIELDS = ("high", "low")


class PrefixTrie(NamedTuple):
    """A trie's `nodes`, and its `endings`, which map each `conv_id` to its terminal `node`.

    A node has its id `node`, its `depth`, and the id of its last `turn`; `conv_id` and `parent_conv_id`, the
    smallest member id of the node and of its parent; `n_convs`, `n_children`; and the subtree totals `n_leaves` and
    `saved_chars`, the number of code points saved by storing shared nodes only once.
    """

    nodes: DataFrame
    endings: DataFrame


def _turn_content() -> Column:
    return struct(text_or_empty("role").alias("role"), text_or_empty().alias("text"))


def _turn_id() -> Column:
    return hash128(text_or_empty("role"), text_or_empty()).withField(
        "n_chars", length(text_or_empty())
    )


def _number_within_partitions(rows: DataFrame) -> DataFrame:
    depth = row_number().over(
        Window.partitionBy("conv_id").orderBy("turn", "tie_break")
    )
    return rows.select(
        "conv_id", depth.cast("long").alias("depth"), col("id").alias("turn")
    )


def _number_across_partitions(rows: DataFrame) -> DataFrame:
    """Number rows globally over even range partitions, then compute depth relative to each conversation's first row."""
    position = col("position")
    numbered = with_row_number(
        rows, ["conv_id", "turn", "tie_break"], "position"
    ).select("conv_id", "position", "id")
    numbered = with_group_aggregate(
        numbered, "conv_id", "first", F.min, position, position
    )
    return numbered.selectExpr("conv_id", "position - first + 1 AS depth", "id AS turn")


def number_turns(
    conversations: DataFrame, turns_per_task: int = TURNS_PER_TASK
) -> DataFrame:
    """Map rows of `conv_id`, `turn`, `role` and `text` to `conv_id`, a 1-based `depth`, and a content id as `turn`.

    Turns are ordered by `turn` (nulls first), with ties broken by role and text; only tied turns have their text
    shuffled. A conversation of more than `turns_per_task` rows is split across tasks, even if all its turns are tied.

    A null role or text is treated as empty, duplicate rows count as separate turns, and rows with a null `conv_id`
    are dropped. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    conversations = conversations.filter(col("conv_id").isNotNull())
    rows = conversations.select(
        struct("conv_id", "turn").alias("place"),
        _turn_content().alias("content"),
        _turn_id().alias("id"),
    )
    tied_turns = Lookup(rows.groupBy("place").count().filter("count > 1"))
    rows = tied_turns.join(rows, "place", col("id"), "left").select(
        "place.*", "id", when(col("count") > 1, col("content")).alias("tie_break")
    )
    skewed = Lookup(
        conversations.groupBy("conv_id").count().filter(col("count") > turns_per_task)
    )
    if skewed.rows.isEmpty():
        return _number_within_partitions(rows)
    rows = materialize(skewed.join(rows, "conv_id", struct("turn", "id"), "left"))
    is_skewed = col("count").isNotNull()
    return _number_within_partitions(rows.filter(~is_skewed)).union(
        _number_across_partitions(rows.filter(is_skewed))
    )


def _node_id(turns: list[Column]) -> Column:
    """Return the id of the node reached by these turns of a block, ignoring trailing nulls.

    An id is the XOR of its block hashes, so the entry nodes of all of a conversation's blocks are computed at once.
    """
    block_hash = when(turns[0].isNotNull(), hash128("block", *turns))
    return struct(
        *(
            col("entry")[field].bitwiseXOR(nvl(block_hash[field], lit(0))).alias(field)
            for field in _HASH_FIELDS
        )
    )


def _group_into_blocks(turns: DataFrame, columns: list[str]) -> DataFrame:
    """Pivot turns to one row per conversation and `block`, with the preceding `entry` node and the total `n_turns`."""
    width = len(columns)
    slots = [
        F.max(when((col("depth") - 1) % width == slot, col("turn")))
        for slot in range(width)
    ]
    blocks = turns.groupBy(
        "conv_id", expr(f"greatest(depth - 1, 0) div {width}").alias("block")
    )
    blocks = materialize(
        blocks.agg(F.max("depth").alias("reach"), *map(Column.alias, slots, columns))
    )
    block_hashes = {field: hash128("block", *columns)[field] for field in _HASH_FIELDS}
    with_entry = with_preceding_totals(
        blocks, "conv_id", ["block"], block_hashes, bit_xor, Column.bitwiseXOR
    )
    with_entry = with_entry.withColumn("entry", struct(*_HASH_FIELDS)).drop(
        *_HASH_FIELDS
    )
    return materialize(
        with_group_aggregate(
            with_entry, "conv_id", "n_turns", F.max, col("reach"), col("block")
        )
    )


def _aggregate_nodes(
    blocks: DataFrame, columns: list[str], *totals: Column
) -> DataFrame:
    """Return one row per node, with `totals` aggregated over its members. `level` is its depth within its block."""
    prefixes = blocks.withColumn("origin", struct("block", "entry")).rollup(
        "origin", *columns
    )
    prefixes = prefixes.agg(
        (len(columns) - bit_count(grouping_id())).alias("level"),
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        *totals,
    )
    level = col("level")
    block = col("origin.block")
    turn = coalesce(
        *(when(level == slot, col(name)) for slot, name in enumerate(columns, 1))
    )
    # This filter references only grouping columns, so Spark pushes it down below the shuffle.
    nodes = prefixes.filter(turn.isNotNull() | ((level == 0) & (block == 0)))
    return nodes.select(
        "*",
        "origin.*",
        turn.alias("turn"),
        (block * len(columns) + level).alias("depth"),
        ((col("n_convs") - 1) * coalesce(turn["n_chars"], lit(0))).alias("own_saving"),
    )


def _aggregate_branches(blocks: DataFrame, columns: list[str]) -> DataFrame:
    """Return the branch's starting depth and totals for each conversation that owns at least one node."""
    nodes = _aggregate_nodes(blocks, columns, F.max("n_turns").alias("longest"))
    return nodes.groupBy("conv_id").agg(
        F.min("depth").alias("fork"),
        count_if(col("longest") == col("depth")).alias("branch_leaves"),
        F.sum("own_saving").alias("branch_saving"),
    )


def _nodes_with_branch_totals(blocks: DataFrame, columns: list[str]) -> DataFrame:
    width, level = len(columns), col("level")
    # An aggregate cannot reference its grouping level, so count children at every level and select one afterwards.
    child_depths = [col("block") * width + slot + 1 for slot in range(width + 1)]
    child_counts = [
        count_if(depth.between(col("fork"), col("n_turns"))) for depth in child_depths
    ]
    nodes = _aggregate_nodes(
        salted_join(
            blocks,
            _aggregate_branches(blocks, columns),
            "conv_id",
            col("block"),
            "left",
        ),
        columns,
        array(*child_counts).alias("children"),
        F.sum("branch_leaves").alias("n_leaves"),
        F.sum("branch_saving").alias("saved_chars"),
    )
    parent_turns = [
        when(level > slot, col(name)) for slot, name in enumerate(columns, 1)
    ]
    return nodes.select(
        _node_id(list(map(col, columns))).alias("node"),
        _node_id(parent_turns).alias("parent"),
        get("children", level).alias("n_children"),
        *(
            "conv_id",
            "depth",
            "turn",
            "n_convs",
            "n_leaves",
            "own_saving",
            "saved_chars",
        ),
    )


def build_trie(
    turns: DataFrame, members: DataFrame | None = None, block_turns: int = BLOCK_TURNS
) -> PrefixTrie:
    """Build the trie from the output of `number_turns`, for any conversation length and any valid `block_turns`.

    The `conv_id` values in `members` count as conversations even if they have no turns, in which case they end at
    the root. The root has depth 0 and no turn or parent. If there are no conversations, the trie has no nodes.
    """
    if not 1 <= block_turns < 32:
        raise ValueError("a block holds 1 to 31 turns")
    turns = turns.select("conv_id", "depth", "turn")
    columns = [f"turn_{slot}" for slot in range(block_turns)]
    if members is not None:
        turns = turns.unionByName(
            members.selectExpr("conv_id", "0L AS depth").dropna(),
            allowMissingColumns=True,
        )
    blocks = _group_into_blocks(turns, columns)
    nodes = materialize(_nodes_with_branch_totals(blocks, columns))

    # Most nodes have a single member. Their subtrees save nothing, and their children have the same member.
    shared = nodes.filter("n_convs > 1")
    unshared = nodes.filter("n_convs = 1").withColumn("saved_chars", lit(0))
    parents = Lookup(shared.selectExpr("node AS parent", "conv_id AS parent_conv_id"))
    shared = with_preceding_totals(
        shared, "conv_id", ["depth"], {"above": col("own_saving")}
    )
    shared = shared.withColumn("saved_chars", col("saved_chars") - col("above")).drop(
        "above"
    )
    with_parents = parents.join(
        shared.unionByName(unshared), "parent", col("node"), "left"
    ).select(
        "conv_id",
        "depth",
        when(col("depth") > 0, coalesce("parent_conv_id", "conv_id")).alias(
            "parent_conv_id"
        ),
        *("n_convs", "n_children", "n_leaves", "saved_chars", "node", "turn"),
    )
    last_node = _node_id(list(map(col, columns))).alias("node")
    return PrefixTrie(
        with_parents, blocks.filter("reach = n_turns").select("conv_id", last_node)
    )


def with_turn_texts(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn (null for the root). Each shared prefix appears once."""
    texts = conversations.select(
        _turn_id().alias("turn"), _turn_content().alias("content")
    ).distinct()
    return salted_join(nodes, texts, "turn", col("node"), "left").select(
        *nodes.columns, "content.*"
    )


def _digest_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a streaming SHA-256 digest over each node's consecutive id lists."""

    def iter_digests() -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node, node_rows in groupby(rows, key=lambda row: row[:2]):
            digest = hashlib.sha256()
            for index, (_, _, ids) in enumerate(node_rows):
                digest.update(b"," + ids if index else ids)
            yield {
                "node": dict(zip(_HASH_FIELDS, node)),
                "ends_sha256": digest.hexdigest(),
            }

    digests = iter_digests()
    while chunk := list(islice(digests, DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Add `ends_sha256`, the hash of the ascending, comma-joined integer ids of the conversations ending at each node.

    Even with many identical conversations, their ids are sorted and concatenated in parallel and are never all held
    in memory at once.
    """
    ship_library(trie.nodes.sparkSession)
    ids_csv = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    id_lists = trie.endings.groupBy(
        "node", shiftright("conv_id", ID_LIST_BITS).alias("list")
    ).agg(ids_csv.alias("ids"))
    sorted_lists = (
        id_lists.repartition("node")
        .sortWithinPartitions("node", "list")
        .select("node.*", "ids")
    )
    digests = sorted_lists.mapInArrow(
        _digest_id_lists, "node struct<high: long, low: long>, ends_sha256 string"
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        hashlib.sha256().hexdigest(), ["ends_sha256"]
    )
