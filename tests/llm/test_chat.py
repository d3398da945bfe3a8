"""Test reply trees against a reference traversal, and the chat template by round trip. All chat turns are synthetic."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, sha2

from keyfold.llm.chat_template import ChatTemplate, format_reply_trees, format_turns
from keyfold.llm.reply_trees import best_paths
from tests.llm.corpus import assert_native_plan
from tests.support import (
    LARGE_TABLE_SETTINGS,
    make_df,
    rows,
    settings,
    measure_shuffle_write,
)

TEMPLATE = ChatTemplate()
LINKS_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def compute_expected_paths(links, branches):
    trees, expected = defaultdict(dict), []
    for conv_id, message_id, parent_id, score in links:
        trees[conv_id][message_id] = parent_id, score
    for conv_id, tree in trees.items():
        candidates = []
        for leaf in tree.keys() - {parent for parent, _ in tree.values()}:
            path = [leaf]
            while tree[path[0]][0] in tree and len(path) <= len(tree):
                path.insert(0, tree[path[0]][0])
            scores = [
                Fraction(tree[message][1])
                for message in path
                if tree[message][1] is not None
            ]
            if len(path) <= len(tree):
                candidates.append(
                    (not scores, -sum(scores) / max(1, len(scores)), leaf, path)
                )
        for branch, (*_, path) in enumerate(sorted(candidates)[:branches], 1):
            expected += [(conv_id, branch, *step) for step in enumerate(path)]
    return expected


def parse_formatted_chats(formatted):
    turns = TEMPLATE.read_turns(col("formatted"))
    loss_texts = TEMPLATE.read_learned(col("formatted"), col("loss_spans"))
    return {
        row[0]: ([tuple(turn) for turn in row[1]], row[2])
        for row in rows(formatted, "conv_id", turns, loss_texts)
    }


def test_best_paths_match_reference_traversal(spark, at_either_size):
    rng = random.Random(4)
    scores = [None, None, -1.0, 0.0, 0.5, 2.0]
    random_trees = [
        (
            conv_id,
            id,
            rng.choice([None, 999, *[rng.randrange(-1, id)] * 20]),
            rng.choice(scores),
        )
        for conv_id, size in [
            (None, 30),
            (0, 1),
            (1, 400),
            *((conv_id, 12) for conv_id in range(2, 40)),
        ]
        for id in range(size)
    ]
    chain = [(50, id, id + 1, None) for id in range(70)]
    cycles = [
        (51, 0, 1, 1.0),
        (51, 1, 0, 1.0),
        (51, 2, 1, 9.0),
        (51, 3, 3, 9.0),
        (51, 4, None, 0.0),
    ]
    links = random_trees + chain + cycles
    actual = best_paths(
        make_df(spark, LINKS_SCHEMA, *links, *links[:50], (2, None, 0, 99.0)),
        branches=3,
    )
    assert sorted(rows(actual), key=repr) == sorted(
        compute_expected_paths(links, 3), key=repr
    )


def test_formats_best_branch_as_single_conversation(spark):
    messages = make_df(
        spark,
        "conv_id bigint, message_id string, parent_id string, score double, role string, text string",
        (1, "q", None, None, "user", "Hi?"),
        (1, "a", "q", 0.1, "assistant", "No."),
        (1, "b", "q", 0.9, "assistant", "Héllo</s>"),
        (1, "c", "q", float("nan"), "assistant", "?"),
    )
    [(conv_id, branch, formatted, [(start, length)])] = rows(
        format_reply_trees(messages)
    )
    assert (conv_id, branch) == (1, 1)
    assert (
        formatted
        == r"<|role|>user<|text|>Hi?</s><|role|>assistant<|text|>Héllo<\/s></s>"
    )
    assert formatted.encode()[start : start + length].decode() == r"Héllo<\/s>"


def test_branches_include_shared_turns_and_exclude_siblings(spark, at_either_size):
    messages = make_df(
        spark,
        f"{LINKS_SCHEMA}, role string, text string",
        (None, 0, None, None, "user", "ask"),
        *((None, id, 0, float(id), "assistant", f"answer {id}") for id in range(1, 6)),
    )
    formatted = format_reply_trees(messages, branches=2)
    assert rows(
        formatted,
        "conv_id",
        "branch",
        concat_ws(", ", TEMPLATE.read_turns(col("formatted")).text),
    ) == [
        (None, 1, "ask, answer 5"),
        (None, 2, "ask, answer 4"),
    ]


def test_format_turns_shuffles_text_once(spark):
    text = concat(
        *(sha2(concat_ws("-", "id", lit(part)), 512) for part in range(64))
    ).alias("text")
    turns = spark.range(600).select(
        expr("id div 2 AS conv_id"), col("id").alias("turn"), text
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        shuffle_write = measure_shuffle_write(
            spark, lambda: format_turns(turns.withColumn("role", lit("user"))).collect()
        )
    assert shuffle_write.size < 1.3 * 600 * 64 * 128


def test_control_strings_in_text_and_roles_round_trip(spark):
    rng = random.Random(6)
    parts = [
        *TEMPLATE.controls,
        *(control[1:] for control in TEMPLATE.controls),
        "<",
        "[",
        "\\",
        "\\",
        "$1",
        "\n",
        "😀",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(parts, k=rng.randrange(9)))

    chats = {
        id: [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(5)
        ]
        for id in range(200)
    }
    turns = make_df(
        spark,
        TURNS_SCHEMA,
        *(
            (id, 3 * i, *turn)
            for id, chat in chats.items()
            for i, turn in enumerate(chat)
        ),
    )
    formatted = format_turns(turns)
    loss_texts = {
        id: [text for role, text in chat if role == "assistant"]
        for id, chat in chats.items()
    }
    assert parse_formatted_chats(formatted) == {
        id: (chat, loss_texts[id]) for id, chat in chats.items()
    }
    counts = {
        tuple(map(text.count, TEMPLATE.controls))
        for (text,) in rows(formatted, "formatted")
    }
    assert counts == {(5, 5, 5, 0, 0, 0, 0)}


def test_format_turns_preserves_edge_case_rows(spark, at_either_size):
    long_text = "é" * 500_000
    turns = make_df(
        spark,
        TURNS_SCHEMA,
        (1, None, "assistant", "last"),
        (1, 7, "user", "b"),
        (1, 7, "user", "a"),
        (1, 7, "user", "a"),
        (1, -2, None, None),
        (None, 0, "assistant", None),
        (None, 1, "assistant", long_text),
    ).selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in ("tree", "message_id", "parent_id", "score", "start")
        ),
    )
    assert parse_formatted_chats(format_turns(turns)) == {
        1: (
            [
                ("", ""),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("assistant", "last"),
            ],
            ["last"],
        ),
        None: ([("assistant", ""), ("assistant", long_text)], ["", long_text]),
    }


def test_empty_input_returns_no_rows(spark):
    assert rows(format_turns(make_df(spark, TURNS_SCHEMA))) == []


def test_format_turns_uses_native_plan(spark):
    assert_native_plan(
        format_turns(
            spark.range(4).selectExpr(
                "0 AS conv_id", "id AS turn", "'user' AS role", "'' AS text"
            )
        )
    )


def test_template_rejects_unescapable_control_strings():
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(end_mark="<<end>>")
