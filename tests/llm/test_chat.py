"""Tests for chat formatting and reply tree branch selection. All chat turns are synthetic."""

import random
from collections import defaultdict
from fractions import Fraction
from hashlib import sha256

import pytest

from costloom.llm.chat import ChatTemplate, format_conversations, format_reply_trees
from costloom.llm.chat_digests import compute_conversation_digests
from costloom.llm.reply_trees import select_top_branches
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows
from tests.support import rows_of

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
REPLIES_SCHEMA = "conv_id long, message_id long, parent_id long, score double"


def reference_digests(turns: list[tuple]) -> dict[int, tuple]:
    by_conversation, digests = defaultdict(list), {}
    for conv_id, *turn in sorted(
        turns, key=lambda row: [(value is None, value) for value in row]
    ):
        by_conversation[conv_id].append((turn[1] or "", turn[2] or ""))
    for conv_id, messages in by_conversation.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests[conv_id] = (
            len(messages),
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
    return digests


def collect_paths(branches) -> dict[tuple, list[int]]:
    paths = defaultdict(list)
    for row in sorted(branches.collect(), key=lambda row: row.position):
        paths[row.conv_id, row.branch_rank].append(row.message_id)
    return dict(paths)


@pytest.mark.parametrize(
    ("per_tree", "broadcasts"), [(None, "spark"), (2, "without_broadcast")]
)
def test_branches_match_leaf_to_root_traversal(request, spark, per_tree, broadcasts):
    request.getfixturevalue(broadcasts)
    rng, rows, expected = random.Random(0), [], {}
    for conv_id, max_lookback in enumerate([1, 2, 3, 50, 50]):
        parents = {
            n: rng.randrange(max(n - max_lookback, 0), n) if n else None
            for n in range(rng.randint(33, 40))
        }
        scores = {n: rng.randint(0, 2) for n in parents}
        rows += [(conv_id, n, parents[n], float(scores[n])) for n in parents]
        paths = [[leaf] for leaf in parents if leaf not in parents.values()]
        for path in paths:
            while path[0]:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -Fraction(sum(map(scores.get, path)), len(path)),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (conv_id, rank): path for rank, path in enumerate(paths[:per_tree], start=1)
        }
    assert (
        collect_paths(
            select_top_branches(spark.createDataFrame(rows, REPLIES_SCHEMA), per_tree)
        )
        == expected
    )


def test_orphans_become_roots_and_cycles_are_dropped(spark):
    edges = {
        1: [(1, 99), (2, 1), (2, 1), (None, 2)],
        2: [(1, 2), (2, 3), (3, 1), (4, 3), (5, None)],
        3: [(1, 1)],
    }
    rows = [
        (conv_id, *edge, None) for conv_id, pairs in edges.items() for edge in pairs
    ] + [(None, 1, None, 1.0)]
    assert collect_paths(
        select_top_branches(spark.createDataFrame(rows, REPLIES_SCHEMA), None)
    ) == {(1, 1): [1, 2], (2, 1): [5]}


def test_formats_top_branch_with_loss_mask_on_assistant_turns(spark):
    rows = [
        (1, "q", None, None, "user", "Café?"),
        (1, "rude", "q", 0.1, "assistant", "No."),
        (1, "kind", "q", 0.9, "assistant", "Yes </s>"),
        (1, "kind", "q", 0.9, "assistant", "Yes </s>"),
    ]
    schema = "conv_id long, message_id string, parent_id string, score double, role string, text string"
    [top_branch] = format_reply_trees(
        spark.createDataFrame(rows, schema).selectExpr("*", "0 AS leaf_id")
    ).collect()
    assert (top_branch.leaf_id, top_branch.branch_rank, top_branch.branch_score) == (
        "kind",
        1,
        0.9,
    )
    assert top_branch.formatted == (
        r"<|im_start|>user<|im_sep|>Café?<|im_end|><|im_start|>assistant<|im_sep|>Yes <\/s><|im_end|>"
    )
    assert [
        top_branch.formatted.encode()[start:end] for start, end in top_branch.loss_spans
    ] == [rb"Yes <\/s>"]


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    template, rng = ChatTemplate(), random.Random(0)
    delimiters = [template.turn_start, template.role_end, template.turn_end]
    fragments = [
        *delimiters,
        *template.reserved,
        "\\",
        "<",
        "|",
        "<\\/s>",
        "im_end|>",
        "$1",
        "\n",
        "é",
        "assistant",
    ]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(200)
    ]
    roles = ["user", "assistant", "assistant", None, "", f"user{template.role_end}"]
    turns = [
        (n % 30, n, rng.choice(roles), text)
        for n, text in enumerate(adversarial_texts + EDGE_CASE_TEXTS)
    ]
    turns += [
        turns[0],
        (0, 0, "assistant", "a tie"),
        (0, None, "user", "no turn"),
        (None, 1, "user", "no id"),
    ]
    turns_df = spark.createDataFrame(turns, TURNS_SCHEMA).selectExpr(
        "*", "0 AS message_id", "'x' AS formatted"
    )
    assert {
        row[0]: row[1:5] for row in compute_conversation_digests(turns_df).collect()
    } == reference_digests(turns)
    formatted = "".join(
        row.formatted for row in format_conversations(turns_df).collect()
    )
    assert [formatted.count(delimiter) for delimiter in delimiters] == [len(turns)] * 3
    assert not any(token in formatted for token in template.reserved)


def test_long_conversation_round_trips_when_split_into_parts(spark, without_broadcast):
    turns = [
        (n // 7 or None, n, ("user", "assistant")[n % 2], f"é {n} </s>")
        for n in range(9)
    ]
    turns_df = spark.createDataFrame(turns, TURNS_SCHEMA)
    digests = compute_conversation_digests(turns_df, turns_per_part=3).collect()
    assert {row[0]: row[1:5] for row in digests} == reference_digests(turns)
    parts = rows_of(
        format_conversations(turns_df, turns_per_part=3),
        "conv_id",
        "part",
        "n_parts",
        "formatted",
    )
    assert [row[:3] for row in parts] == [
        (None, 0, 3),
        (None, 1, 3),
        (None, 2, 3),
        (1, 0, 1),
    ]
    assert sum(len(row[3]) for row in parts) == sum(
        row.formatted_chars for row in digests
    )


def test_long_conversation_is_not_split_by_default(spark):
    turns_df = spark.createDataFrame(
        [(1, n, "assistant", str(n)) for n in range(4100)], TURNS_SCHEMA
    )
    [row] = format_conversations(turns_df).collect()
    assert row.__fields__ == [
        "conv_id",
        "leaf_id",
        "branch_rank",
        "branch_score",
        "formatted",
        "loss_spans",
    ]
    assert [int(row.formatted[start:end]) for start, end in row.loss_spans] == list(
        range(4100)
    )


def test_empty_input_returns_no_conversations(spark):
    assert rows_of(format_conversations(spark.createDataFrame([], TURNS_SCHEMA))) == []


def test_sample_conversations_round_trip(spark, sample_dir):
    turns = [
        tuple(turn.values()) for turn in read_table_rows(sample_dir, "conversations")
    ]
    digests = compute_conversation_digests(spark.createDataFrame(turns, TURNS_SCHEMA))
    assert {row[0]: row[1:5] for row in digests.collect()} == reference_digests(turns)
