import random

import pytest
from pyspark.sql.functions import col

from arqueo.llm.chat_formatting import (
    select_best_paths,
    format_conversations,
    format_paths,
    extract_loss_texts,
    parse_turns,
)
from arqueo.llm.tables import CONVERSATIONS
from tests.llm.corpus import sort_rows, generate_text, table, collect_tuples

# All chat turns in this module are synthetic.
MESSAGE_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, score double, role string, text string"


def brute_force_branches(rows, max_branches):
    messages = {row[:2]: row for row in rows}
    paths = {}
    for conv_id, leaf_id in set(messages) - {(row[0], row[2]) for row in rows}:
        path = [messages[conv_id, leaf_id]]
        while (conv_id, path[0][2]) in messages:
            path.insert(0, messages[conv_id, path[0][2]])
        paths.setdefault(conv_id, []).append(
            (sum(row[3] or 0.0 for row in path) / len(path), len(path), -leaf_id, path)
        )
    return sort_rows(
        (conv_id, branch, score, position, row[1])
        for conv_id, candidates in paths.items()
        for branch, (score, _, _, path) in enumerate(
            sorted(candidates, reverse=True)[:max_branches], 1
        )
        for position, row in enumerate(path, 1)
    )


@pytest.mark.parametrize("branches", [2, None])
def test_best_paths_match_brute_force_traversal(spark, no_python, branches):
    rng = random.Random(5)
    rows = [
        (
            conv_id,
            message_id,
            rng.choice([None, 999, *[rng.randrange(-1, message_id)] * 9]),
            rng.choice([None, 1.0, 2.0]),
        )
        for conv_id in (None, 1, 2)
        for message_id in range(30)
    ]
    rows += [(3, message_id, message_id - 1, 1.0) for message_id in range(19)]
    rows += [
        (4, message_id, 0 if message_id else None, 1.0) for message_id in range(80)
    ]
    messages_df = table(spark, rows + rows[:5], MESSAGE_SCHEMA)
    assert collect_tuples(
        select_best_paths(messages_df, branches)
    ) == brute_force_branches(rows, branches)


def test_formats_best_branch_and_excludes_cycles(spark):
    rows = [
        (1, 1, None, None, "user", "Hi"),
        (1, 2, 1, 0.0, "assistant", "Go away"),
        (1, 3, 1, 1.0, "assistant", "Héllo"),
        (1, 4, 5, 9.0, "user", "in"),
        (1, 5, 4, 9.0, "user", "a cycle"),
        (1, 6, 5, 9.0, "user", "and below it"),
        (2, 1, 1, 9.0, "user", "its own parent"),
    ]
    messages_df = table(spark, rows, MESSAGE_SCHEMA)
    [best_branch] = format_paths(select_best_paths(messages_df), messages_df).collect()
    assert best_branch[:4] == (
        1,
        1,
        0.5,
        "<turn>user<says>Hi</turn>\n<turn>assistant<says>Héllo</turn>\n",
    )
    assert list(map(tuple, best_branch.loss_spans)) == [(47, 5, 47, 6)]


def test_turns_and_loss_texts_round_trip(spark, no_python):
    rng = random.Random(2)
    fragments = [
        "\\",
        "<",
        "turn>",
        "<turn>",
        "</turn>",
        "</turn>\n",
        "<says>",
        "\n",
        "😀",
        "$1",
    ]
    adversarial_texts = ["".join(rng.choices(fragments, k=6)) for _ in range(120)]
    rows = [
        (
            i % 20,
            i // 20,
            rng.choice(["user", "assistant", adversarial_texts[i - 1]]),
            text,
        )
        for i, text in enumerate(adversarial_texts)
    ]
    rows += [
        (None, 0, None, None),
        (None, None, "assistant", ""),
        (None, 7, "assistant", generate_text(1, 60_000)),
    ]
    rows += [(30, 1, "assistant", "twice")] * 2 + [
        (30, 1, "assistant", "tied"),
        (30, -4, "user", "first"),
    ]
    text_col = col("text")
    formatted_df = format_conversations(table(spark, rows, CONVERSATIONS.ddl))
    parsed_df = formatted_df.select(
        "conv_id",
        text_col,
        "loss_spans",
        parse_turns(text_col),
        extract_loss_texts(text_col, col("loss_spans")),
    )
    expected = {}
    for conv_id, turn, role, content in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        expected.setdefault(conv_id, []).append((role or "", content or ""))
    for conv_id, formatted_text, spans, turns, loss_texts in parsed_df.collect():
        assert list(map(tuple, turns)) == expected.pop(conv_id)
        assert loss_texts == [turn.text for turn in turns if turn.role == "assistant"]
        assert (
            formatted_text.count("<turn>")
            == formatted_text.count("<says>")
            == formatted_text.count("</turn>")
            == len(turns)
        )
        for start, length, byte_start, byte_length in spans:
            assert (
                formatted_text[start : start + length].encode()
                == formatted_text.encode()[byte_start : byte_start + byte_length]
            )
    assert not expected


def test_handles_empty_input(spark):
    assert format_conversations(table(spark, [], CONVERSATIONS.ddl)).count() == 0
