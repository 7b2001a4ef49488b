"""Test that chat formatting round-trips conversations. All turns defined here are synthetic."""

import random
from collections import defaultdict

from tests.comparing import assert_same_rows, largest_task_share, to_rows
from tests.llm.corpora import sha256, read_table_rows, with_clashing_columns
from tillframe.llm.chat import PART_FIELDS, PartVisitor, format_chats, with_text_parts
from tillframe.llm.queries import chat_digests
from tillframe.llm.tables import load_corpus_table
from tillframe.session import temporary_settings
from tillframe.sources.tables import create_small_table

PART_TYPE = ", ".join(f"{name}: {dtype}" for name, dtype in PART_FIELDS.items())
TYPED_TURNS_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_TYPE}>>"
)


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns = [turn[2:] for turn in sorted(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def test_round_trips_injected_special_tokens_and_edge_cases(corpus_table):
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|im_sep|>",
        "assistant",
        "<",
        "|",
        "\\",
        "\n",
        "😀",
    ]
    fragments += ["\ufeff", "$1", "<\\", " "]
    rng = random.Random(4)

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (i % 90, i, rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
        for i in range(700)
    ]
    rows += [
        (100, 0, None, None),
        (100, 1, "assistant", None),
        (100, None, "user", "last"),
    ]
    rows += [
        (101, 0, "user", "b"),
        (101, 0, "user", "a"),
        *[(101, 1, "assistant", "twice")] * 2,
    ]
    rows += [(None, -5, "user", "no id"), (None, 900, "assistant", "é" * 300_000)]
    rng.shuffle(rows)
    result_df = chat_digests(with_clashing_columns(corpus_table("conversations", rows)))
    assert_same_rows(result_df.drop("formatted_chars"), expected_digests(rows))


def test_typed_parts_become_placeholders_in_order(spark):
    user_parts = [
        {"type": "text", "text": "Compare <"},
        {"text": "|image|> with "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "audio", "uri": "d.wav", "seconds": float("nan")},
        {"type": "hologram", "uri": "e"},
        None,
    ]
    assistant_parts = [
        {"type": "text", "text": "Here: "},
        {"type": "image", "uri": "f.png"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns = create_small_table(spark, rows, TYPED_TURNS_SCHEMA)
    chat = format_chats(turns, PartVisitor(tokens_per_page=10)).head()
    assert chat.formatted == (
        "<|im_start|>user<|im_sep|>Compare <\\|image|> with "
        "<|image|><|audio|><|document|><|audio|><|attachment|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>Here: <|image|><|im_end|>\n"
        "<|im_start|>user<|im_sep|><|im_end|>\n"
    )
    assert [
        (chat.formatted[a.start : a.end], a.uri, a.tokens) for a in chat.attachments
    ] == [
        ("<|image|>", "a.png", 3),
        ("<|audio|>", "b.wav", 51),
        ("<|document|>", "c.pdf", 30),
        ("<|audio|>", "d.wav", 1),
        ("<|attachment|>", "e", 1),
        ("<|image|>", "f.png", 1),
    ]
    assert chat.attachment_tokens == 87
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "Here: <|image|>"
    ]


def test_long_conversation_is_split_across_partitions(spark, corpus_table):
    turns = corpus_table(
        "conversations", [(1, i, "user", f"turn {i}") for i in range(256 * 40)]
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        chats = format_chats(with_text_parts(turns))
        assert set(to_rows(chats.select("n_turns", "n_segments"))) == {(256, 40)}
        assert largest_task_share(chats) < 0.3


def test_empty_input_returns_no_conversations(corpus_table):
    assert to_rows(chat_digests(corpus_table("conversations", []))) == []


def test_round_trips_sample_conversations(spark, sample_dir):
    result_df = chat_digests(load_corpus_table(spark, sample_dir, "conversations"))
    rows = read_table_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert_same_rows(result_df.drop("formatted_chars"), expected_digests(rows))
