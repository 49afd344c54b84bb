"""Test chat formatting with hand-written expectations and round trips. All turns are synthetic."""

import random

from pyspark.sql import functions as F

from probelake.llm.chat import (
    PART_FIELDS,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.comparing import get_physical_plan

PART_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PART_FIELDS.items()
)
TURNS_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)


def text(words):
    return {"type": "text", "text": words}


def format_and_parse(spark, rows, **options):
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"segment": F.lit(9), "text": F.lit("")}
    )
    formatted_df = format_conversations(turns_df, **options)
    return formatted_df.select(
        "*",
        parse_turns(F.col("formatted")).alias("turns"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    ).orderBy("conv_id", F.asc_nulls_last("segment"))


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    image = {"type": "image", "uri": "a.png", "width": 57, "height": 28}
    audio = {"type": "audio", "uri": "b.wav", "seconds": 1.5}
    document = {"type": "document", "uri": "c.pdf", "pages": 2}
    rows = [
        (1, 1, "assistant", [text("😀 "), document, text("<image 1>")]),
        (1, 0, "user", [text("a<b "), image, audio]),
    ]
    result_df = format_and_parse(spark, rows)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("EvalPython", "Arrow", "Pandas")
    )
    (chat,) = result_df.collect()
    assert chat.formatted == (
        "<turn><role>user</role>a<b <image 1><audio 2></turn>\n"
        "<turn><role>assistant</role>😀 <document 3><\\image 1></turn>\n"
    )
    assert chat.attachments == [
        (1, "image", "a.png", 27, 3),
        (2, "audio", "b.wav", 36, 38),
        (3, "document", "c.pdf", 83, 1024),
    ]
    assert (chat.attachment_tokens, chat.loss) == (1065, "😀 <image 1>")


def test_text_round_trips_with_markers_split_across_parts(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "\\",
        "/",
        "turn",
        "tu",
        "rn",
        ">",
        "role",
        "\n",
        "</turn>\n",
        "image 1>",
        "é",
    ]
    roles = ["assistant", "user", "</role>\n"]
    parts = [text("".join(rng.choices(fragments, k=3))) for _ in range(3600)]
    rows = [(n // 40, n % 40, rng.choice(roles), parts[n::1200]) for n in range(1200)]
    expected_turns = [
        (role, "".join(part["text"] for part in parts)) for *_, role, parts in rows
    ]
    segments = format_and_parse(
        spark, rng.sample(rows, len(rows)), segment_turns=16
    ).collect()
    assert len(segments) == 90
    assert [turn for segment in segments for turn in segment.turns] == expected_turns
    assert "".join(s.loss for s in segments) == "".join(
        t for r, t in expected_turns if r == "assistant"
    )


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "</turn>" * 200_000
    unsized_attachments = [
        {"type": "image"},
        {"type": "audio", "seconds": float("inf")},
    ]
    rows = [
        (None, None, None, None),
        (None, 0, "assistant", [text("b")]),
        (
            None,
            0,
            "assistant",
            [text("a"), None, text(None), {"type": "video", "text": "?"}],
        ),
        (None, 0, "assistant", [text("b")]),
        (2, -1, "assistant", [text(long_text), *unsized_attachments]),
    ]
    tied_turns_row, null_turn_row, long_text_row = format_and_parse(
        spark, rows
    ).collect()
    assert (tied_turns_row.loss, len(tied_turns_row.turns)) == ("a?bb", 3)
    assert (null_turn_row.segment, null_turn_row.turns, null_turn_row.loss) == (
        None,
        [("", "")],
        "",
    )
    assert (long_text_row.loss == long_text, long_text_row.attachment_tokens) == (
        True,
        2,
    )
    assert format_and_parse(spark, []).isEmpty()
