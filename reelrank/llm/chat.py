"""Turning conversations with text, image, audio and document parts into training text.

A turn is written as `<|im_start|>role<|im_sep|>content<|im_end|>` and a line break. In the content, an
attachment is a placeholder such as `<|image|>`, and `<|part|>` stands between two texts. Every control
string begins with `<|`, which `escape` keeps out of roles and texts. Everything here is built from SQL functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.spans import array_sum, span

PART_SCHEMA = "STRUCT<type: STRING, text: STRING, uri: STRING, width: INT, height: INT, seconds: DOUBLE, pages: INT>"
PART_DETAIL_FIELDS = ("text", "uri", "width", "height", "seconds", "pages")

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>\n"
TEXT_BREAK = "<|part|>"
TURN_PATTERN = rf"(?s)\Q{TURN_START}\E(.*?)\Q{ROLE_END}\E(.*?)\Q{TURN_END}\E"
CONTROL_TOKEN_PATTERN = r"<\|\w+\|>"


def escape_control_tokens(text: Column) -> Column:
    """Add a backslash wherever only backslashes, or nothing, stand between `<` and `|`."""
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|)", "<$1")


def content_part(kind: str, **details: Column) -> Column:
    """One part of a turn, such as `content_part("image", uri=..., width=..., height=...)`."""
    return F.struct(
        F.lit(kind), *(details.get(name, F.lit(None)) for name in PART_DETAIL_FIELDS)
    ).cast(PART_SCHEMA)


@dataclass(frozen=True)
class PartVisitor:
    """How each type of part is written, and how many tokens a model expands its placeholder into.

    An attachment of unknown size counts as one patch, token or page. One of an unknown type is written
    as `<|attachment|>` and counts one token. A null part, or one without a type, is a text.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """(kind, written, uri, n_tokens) of a part."""
        kind = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(_render_placeholder("attachment", part, F.lit(1)))
        )

    def visit_text(self, part: Column) -> Column:
        return _build_rendered_part(
            "text",
            escape_control_tokens(F.coalesce(part["text"], F.lit(""))),
            F.lit(None),
            F.lit(0),
        )

    def visit_image(self, part: Column) -> Column:
        across, down = (
            _ceil_or_one(part[side] / self.patch_pixels) for side in ("width", "height")
        )
        return _render_placeholder("image", part, across * down)

    def visit_audio(self, part: Column) -> Column:
        return _render_placeholder(
            "audio", part, _ceil_or_one(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return _render_placeholder(
            "document", part, _ceil_or_one(part["pages"]) * self.tokens_per_page
        )


def _ceil_or_one(amount: Column) -> Column:
    """An amount rounded up, or 1 if it is missing or no plausible size."""
    return F.when((amount > 0) & (amount < 2**31), F.ceil(amount)).otherwise(1)


def _build_rendered_part(
    kind: str, written: Column, uri: Column, n_tokens: Column
) -> Column:
    return F.struct(F.lit(kind), written, uri, n_tokens).cast(
        "STRUCT<kind: STRING, written: STRING, uri: STRING, n_tokens: BIGINT>"
    )


def _render_placeholder(kind: str, part: Column, n_tokens: Column) -> Column:
    return _build_rendered_part(kind, F.lit(f"<|{kind}|>"), part["uri"], n_tokens)


def format_chats(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_turns: int = 64,
) -> DataFrame:
    """(conv_id, segment, text, loss_spans, attachments, attachment_tokens) for (conv_id, turn, role, parts).

    A conversation is the texts of its segments in order. Each covers `segment_turns` turn numbers, so an
    endless conversation is spread over many rows and tasks. `loss_spans` mark the texts of `trained_role`,
    and `attachments` give (start, end, kind, uri, n_tokens) of each placeholder, in code points of the segment.

    Every row is a turn, also a repeated one. Rows with one turn number are ordered by role and then by
    content; those without a number come first, in segment null. A null role, text or list of parts is
    empty. Rows without a conv_id form one conversation. Other columns are ignored.
    """
    role = F.coalesce("role", F.lit(""))
    visited = turns.select(
        "conv_id",
        F.floor(F.col("turn") / segment_turns).alias("segment"),
        "turn",
        role.alias("role"),
        F.concat(F.lit(TURN_START), escape_control_tokens(role), F.lit(ROLE_END)).alias(
            "header"
        ),
        F.transform(
            F.coalesce("parts", F.array()), lambda part: visitor.visit(part)
        ).alias("parts"),
    )
    written = visited.withColumn(
        "pieces", F.transform("parts", _render_with_separator)
    ).withColumns(
        {
            "text": F.concat("header", F.array_join("pieces", ""), F.lit(TURN_END)),
            "lengths": F.transform("pieces", lambda piece: F.length(piece)),
        }
    )
    order = Window.partitionBy("conv_id", "segment").orderBy("turn", "role", "parts")
    before = F.sum(F.length("text")).over(
        order.rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = written.withColumn(
        "content_start", F.zeroifnull(before) + F.length("header")
    )

    parts = F.transform("parts", _add_part_offsets)
    trained = F.filter(
        parts, lambda part: (part["kind"] == "text") & (F.col("role") == trained_role)
    )
    turn = F.struct(
        "content_start",
        "text",
        F.transform(trained, lambda part: span(part["start"], part["end"])).alias(
            "loss_spans"
        ),
        F.filter(parts, lambda part: part["kind"] != "text").alias("attachments"),
    )
    segments = placed.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    attachments = F.flatten("turns.attachments")
    return segments.select(
        "conv_id",
        "segment",
        F.array_join("turns.text", "").alias("text"),
        F.flatten("turns.loss_spans").alias("loss_spans"),
        attachments.alias("attachments"),
        array_sum(attachments["n_tokens"]).alias("attachment_tokens"),
    )


def _render_with_separator(part: Column, number: Column) -> Column:
    """Two texts are kept apart, or the end of one and the start of the next could spell a control string."""
    follows_text = (part["kind"] == "text") & (
        F.get("parts", number - 1)["kind"] == "text"
    )
    return F.concat(F.when(follows_text, TEXT_BREAK).otherwise(""), part["written"])


def _add_part_offsets(part: Column, number: Column) -> Column:
    end = F.col("content_start") + array_sum(F.slice("lengths", 1, number + 1))
    details = (part[name].alias(name) for name in ("kind", "uri", "n_tokens"))
    return F.struct(
        (end - F.length(part["written"])).alias("start"), end.alias("end"), *details
    )


def parse_turns(text: Column) -> Column:
    """Read formatted text back as a list of (role, text), each turn's texts joined and its attachments left out."""

    def restore(role: Column, content: Column) -> Column:
        texts = F.transform(F.split(content, CONTROL_TOKEN_PATTERN), unescape)
        return F.struct(
            unescape(role).alias("role"), F.array_join(texts, "").alias("text")
        )

    return F.zip_with(
        F.regexp_extract_all(text, F.lit(TURN_PATTERN), 1),
        F.regexp_extract_all(text, F.lit(TURN_PATTERN), 2),
        restore,
    )


def extract_trained_text(text: Column, loss_spans: Column) -> Column:
    """All that lies under the loss mask, unescaped and joined."""
    pieces = F.transform(
        loss_spans,
        lambda one: unescape(text.substr(one["start"] + 1, one["end"] - one["start"])),
    )
    return F.array_join(pieces, "")


def audit_chats(segments: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests per conversation, read back from the output of `format_chats` alone.

    They show whether turns and loss mask survived formatting. Segments are parsed side by side, but a
    digest cannot be computed in parts, so its last step holds a conversation's text as one value.
    """
    turns = parse_turns(F.col("text"))
    lines = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = segments.withColumns(
        {
            "lines": lines,
            "trained": extract_trained_text(F.col("text"), F.col("loss_spans")),
        }
    )
    gathered = parsed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("segment", "lines", "trained"))).alias(
            "read"
        ),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sum(F.size("attachments")).alias("n_attachments"),
        F.sum("attachment_tokens").alias("attachment_tokens"),
    )
    all_lines = F.flatten("read.lines")
    all_trained = F.array_join("read.trained", "")
    return gathered.select(
        "conv_id",
        F.size(all_lines).cast("long").alias("n_turns"),
        F.sha2(F.array_join(all_lines, ""), 256).alias("turns_sha256"),
        F.length(all_trained).cast("long").alias("loss_chars"),
        F.sha2(all_trained, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_attachments",
        "attachment_tokens",
    )
