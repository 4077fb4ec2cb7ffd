"""All chat turns in this file are synthetic test data."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_rows_equal
from tests.llm.samples import read_table_rows
from wardline.llm import prefix_trie, queries, shuffles
from wardline.llm.prefix_trie import build_trie, number_turns, with_ending_digests

SCHEMA = "conv_id long, turn long, role string, text string"
NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_chars",
)


def group_turns_by_conversation(rows):
    """Map each non-null conversation ID to its ordered `(role, text)` turns."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(conv_turns)]
        for conv_id, conv_turns in turns.items()
        if conv_id is not None
    }


def reference_trie_nodes(conversations):
    """Compute the `NODE_COLUMNS` values and digest of every node by recursive trie traversal."""
    rows = []

    def visit(conv_ids, depth, parent_id, n_chars):
        children = defaultdict(list)
        for conv_id in conv_ids:
            children[tuple(conversations[conv_id][depth : depth + 1])].append(conv_id)
        ending_digest = hashlib.sha256(
            ",".join(map(str, children.pop((), []))).encode()
        ).hexdigest()
        child_stats = [
            visit(group, depth + 1, conv_ids[0], len(text))
            for ((_, text),), group in children.items()
        ]
        n_leaves = sum(n_leaves for n_leaves, _ in child_stats) or 1
        saved_chars = (len(conv_ids) - 1) * n_chars + sum(
            saved_chars for _, saved_chars in child_stats
        )
        rows.append(
            (
                conv_ids[0],
                depth,
                parent_id,
                len(conv_ids),
                len(children),
                n_leaves,
                saved_chars,
                ending_digest,
            )
        )
        return n_leaves, saved_chars

    visit(sorted(conversations), 0, None, 0)
    return rows


def build_trie_nodes(conversations_df, **options):
    return with_ending_digests(
        build_trie(number_turns(conversations_df), **options)
    ).select(*NODE_COLUMNS, "ends_sha256")


def test_trie_matches_hand_computed_example(frame):
    conversations = {
        7: ["hi", "yes"],
        3: ["hi", "no", "bye"],
        5: ["hi", "no"],
        9: ["oh"],
    }
    rows = [
        (conv_id, 10 * turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    expected = [
        (3, 0, None, 4, 2, 3, 6),
        (3, 1, 3, 3, 2, 2, 6),
        (3, 2, 3, 2, 1, 1, 2),
        (3, 3, 3, 1, 0, 1, 0),
    ]
    expected += [(7, 2, 3, 1, 0, 1, 0), (9, 1, 3, 1, 0, 1, 0)]
    assert_rows_equal(
        build_trie_nodes(frame(rows, SCHEMA)).select(*NODE_COLUMNS), expected
    )


@pytest.mark.parametrize("block_turns", [1, 3, 8])
def test_branches_at_every_depth_match_reference_trie(frame, monkeypatch, block_turns):
    monkeypatch.setattr(shuffles, "RUN_BITS", 2)
    monkeypatch.setattr(prefix_trie, "ID_LIST_BITS", 3)
    rng = random.Random(block_turns)
    conversations = [["a"] * 16] * 40
    for _ in range(120):
        prefix = rng.choice(conversations)[: rng.randint(0, 30)]
        conversations.append(
            prefix + rng.choices(["a", "bb", "🙂é", ""], k=rng.choice([0, 0, 1, 2, 9]))
        )
    rng.shuffle(conversations)
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in enumerate(conversations, -20)
        for turn, text in enumerate(texts)
    ]
    conv_ids_df = frame(
        [(conv_id,) for conv_id in [*range(-20, 140), None, 0]], "conv_id long"
    )
    expected = reference_trie_nodes(
        dict.fromkeys(range(-20, 140), []) | group_turns_by_conversation(rows)
    )
    assert_rows_equal(
        build_trie_nodes(
            frame(rows, SCHEMA).repartition(5),
            members=conv_ids_df,
            block_turns=block_turns,
        ),
        expected,
    )


def test_trie_handles_edge_case_rows(frame):
    long_text = "many words " * 300_000
    rows = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "bot", "z"),
        (1, 0, "bot", "z"),
    ]
    rows += [
        (2, -4, "", ""),
        (2, 2**62, "bot", "z"),
        (None, 0, "user", "lost"),
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
    ]
    rows += [
        (5, 1, "user", long_text),
        (6, None, "user", long_text),
        (7, 1, "user", long_text + "!"),
    ]
    conflicting_columns = (
        f"'extra' AS {name}"
        for name in ("depth", "place", "count", "run", "id", "block")
    )
    assert_rows_equal(
        build_trie_nodes(frame(rows, SCHEMA).selectExpr("*", *conflicting_columns)),
        reference_trie_nodes(group_turns_by_conversation(rows)),
    )
    assert build_trie_nodes(frame([], SCHEMA)).count() == 0


def test_trie_handles_conversations_with_thousands_of_turns(spark):
    text_expr = "if(id < 18000, 'x', string(id)) AS text"
    turns_df = spark.range(20_000).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", text_expr
    )
    prefix_nodes = [
        (0, depth, 0, 2, 1 + (depth == 9_000), 2, 9_001 - depth)
        for depth in range(1, 9_001)
    ]
    suffix_nodes = [
        (c, d, c * (d > 9_001), 1, int(d < 10_000), 1, 0)
        for c in (0, 1)
        for d in range(9_001, 10_001)
    ]
    assert_rows_equal(
        build_trie_nodes(turns_df).select(*NODE_COLUMNS),
        [(0, 0, None, 2, 1, 2, 9_000), *prefix_nodes, *suffix_nodes],
    )


@pytest.mark.parametrize("turn", ["bigint(null)", "id * 100000"])
def test_skewed_conversation_is_numbered_across_partitions(spark, configure, turn):
    configure("spark.sql.adaptive.enabled", "false")
    columns = (
        "if(id % 3 < 2, id % 3, 2 + id div 30) AS conv_id",
        f"{turn} AS turn",
        "'user' AS role",
    )
    turns_df = spark.range(6_000, numPartitions=4).selectExpr(
        *columns, "string(id % 2) AS text"
    )
    numbered_rows = (
        number_turns(turns_df, turns_per_task=500)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    text_by_turn = {
        row.turn: str(row.depth - 1)
        for row in number_turns(turns_df.filter("conv_id = 0").limit(2)).collect()
    }
    conversations = group_turns_by_conversation(turns_df.collect())
    expected = [
        (conv_id, depth, text)
        for conv_id, turns in conversations.items()
        for depth, (_, text) in enumerate(turns, 1)
    ]
    assert_rows_equal(
        [(row.conv_id, row.depth, text_by_turn[row.turn]) for row in numbered_rows],
        expected,
    )
    assert (
        max(Counter(row.task for row in numbered_rows if row.conv_id == 0).values())
        < 1_000
    )


def test_job_attaches_text_to_each_node(spark, medium_dir):
    conversations = group_turns_by_conversation(
        read_table_rows(medium_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    expected = [
        (*node[:7], *[(None, None), *conversations[node[0]]][node[1]])
        for node in reference_trie_nodes(conversations)
    ]
    assert_rows_equal(queries.conversation_trie(spark, medium_dir), expected)
