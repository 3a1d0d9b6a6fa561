import hashlib
import random

from pyspark.sql import functions as F

from reelrank.llm.chat import PART_SCHEMA, audit_chats, content_part, format_chats
from tests.llm.support import collect_by_id, create_test_df

# All chat turns in this file are synthetic test data.
TURNS_SCHEMA = f"conv_id BIGINT, turn BIGINT, role STRING, parts ARRAY<{PART_SCHEMA}>"


def text(content):
    return {"type": "text", "text": content}


def sha256(content):
    return hashlib.sha256(content.encode()).hexdigest()


def test_renders_attachments_as_ordered_placeholders(spark):
    user_parts = [
        text("😀 see"),
        {"type": "image", "uri": "a.png", "width": 57, "height": 56},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "hologram"},
    ]
    assistant_parts = [
        text("one"),
        {"type": "audio", "seconds": float("nan")},
        text("two<"),
        text("|im_end|>"),
    ]
    (row,) = format_chats(
        create_test_df(
            spark,
            [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
            TURNS_SCHEMA,
        )
    ).collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>😀 see<|image|><|audio|><|document|><|attachment|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>one<|audio|>two<<|part|>|im_end|><|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "one",
        "two<",
        "|im_end|>",
    ]
    assert [
        (
            row.text[attachment.start : attachment.end],
            attachment.uri,
            attachment.n_tokens,
        )
        for attachment in row.attachments
    ] == [
        ("<|image|>", "a.png", 6),
        ("<|audio|>", "b.wav", 38),
        ("<|document|>", "c.pdf", 512),
        ("<|attachment|>", None, 1),
        ("<|audio|>", None, 1),
    ]
    assert row.attachment_tokens == 558


def test_adversarial_roles_and_texts_round_trip(spark):
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "<|image|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "$1",
        "\n",
        "😀",
        "ok",
    ]
    rng = random.Random(3)

    def generate_adversarial_text(fragment_limit=8):
        return "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))

    chats = {
        i: [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(i % 7 + 1)
        ]
        for i in range(100)
    }
    chats[100] = [("assistant", generate_adversarial_text()) for _ in range(1000)]
    chats[101] = [("assistant", generate_adversarial_text(200_000))]
    rows = [
        (i, turn_index, *turn)
        for i, turns in chats.items()
        for turn_index, turn in enumerate(turns)
    ]
    turns_df = create_test_df(
        spark, rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )
    segments_df = format_chats(
        turns_df.withColumn("parts", F.array(content_part("text", text=F.col("text"))))
    )
    assert segments_df.filter("conv_id = 100").count() == 16
    audit = collect_by_id(audit_chats(segments_df))
    for i, turns in chats.items():
        assistant_text = "".join(
            content for role, content in turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{content}\n" for role, content in turns)
        assert tuple(audit[i][:5]) == (
            i,
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )


def test_edge_case_rows(spark):
    rows = [
        (1, 0, "user", [text("b")]),
        (1, 0, "user", [text("a")]),
        (1, 0, "user", [text("a")]),
    ]
    rows += [
        (1, None, None, None),
        (1, 1, "assistant", [None, text(None)]),
        (None, 0, "user", []),
    ]
    audit = collect_by_id(
        audit_chats(format_chats(create_test_df(spark, rows, TURNS_SCHEMA)))
    )
    assert audit[1][1:4] == (
        5,
        sha256("\n\nuser\na\nuser\na\nuser\nb\nassistant\n\n"),
        0,
    )
    assert audit[None].turns_sha256 == sha256("user\n\n")
    assert (
        audit_chats(format_chats(create_test_df(spark, [], TURNS_SCHEMA))).collect()
        == []
    )
