"""Format conversations of typed content parts as training text with a loss mask.

Each turn is rendered as ``<|im_start|>role<|im_sep|>content<|im_end|>`` plus a newline. The content
concatenates the parts in order: text inline, and a placeholder such as ``<|image|>`` for each
attachment. The model later expands a placeholder into tokens based on the attachment's size.

To prevent control token injection, a backslash is inserted after every ``<`` that precedes a ``|``,
a backslash or the end of its part. Removing those backslashes restores the original text.

This module uses only built-in Spark functions.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillframe.llm.spans import extract_span_texts
from tillframe.operators.joins import attach

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_SEGMENT = 256

# Schema of a content part. Each part type uses a subset of the fields and leaves the rest null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


@dataclass(frozen=True)
class PartVisitor:
    """Computes the text and token count for each part type. Subclass it to support other models.

    An attachment with a missing or invalid size counts as one token, for its placeholder.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Return the rendered text (``piece``) and, for attachments, token count (``tokens``)."""
        part_type = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(_make_placeholder("attachment", F.lit(1)))
        )

    def visit_text(self, part: Column) -> Column:
        """Escape the text, leaving token counting to the tokenizer."""
        return F.struct(
            escape(part["text"]).alias("piece"), F.lit(None).alias("tokens")
        )

    def visit_image(self, part: Column) -> Column:
        """Return an image placeholder with one token per square patch."""
        n_cols, n_rows = (
            F.ceil(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return _make_placeholder("image", F.when(n_cols > 0, n_cols * n_rows))

    def visit_audio(self, part: Column) -> Column:
        """Return an audio placeholder with a fixed number of tokens per second."""
        n_tokens = part["seconds"] * self.tokens_per_second
        return _make_placeholder(
            "audio", F.when(n_tokens.between(0, 2**31), F.ceil(n_tokens))
        )

    def visit_document(self, part: Column) -> Column:
        """Return a document placeholder with a fixed number of tokens per page."""
        return _make_placeholder(
            "document", part["pages"].cast("long") * self.tokens_per_page
        )


def _make_placeholder(name: str, n_tokens: Column) -> Column:
    clamped_count = F.greatest(n_tokens, F.lit(1)).cast("long")
    return F.struct(F.lit(f"<|{name}|>").alias("piece"), clamped_count.alias("tokens"))


def escape(text: Column) -> Column:
    """Escape text so it cannot contain or start a control token. Null becomes an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def content_part(**fields: Column) -> Column:
    """Build a content part struct with the ``PART_FIELDS`` schema. Omitted fields are null."""
    columns = {
        name: fields.get(name, F.lit(None)).cast(dtype)
        for name, dtype in PART_FIELDS.items()
    }
    return F.struct(*(value.alias(name) for name, value in columns.items()))


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a ``parts`` column that wraps each turn's ``text`` in a single text part."""
    return turns.withColumn(
        "parts", F.array(content_part(type=F.lit("text"), text=F.col("text")))
    )


def format_chats(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``, ignoring other columns.

    To bound task memory, conversations are split into one row per range of ``turns_per_segment``
    turn numbers. A conversation consists of ``n_segments`` rows ordered by ``segment``; most have
    only one. Each row also has ``conv_id``, ``n_turns``, ``formatted``, and:

    - ``loss_spans``: the content span in ``formatted`` of each turn with a trained role;
    - ``attachments``: each placeholder's span, ``type``, ``uri`` and ``tokens``, in order;
    - ``attachment_tokens``: the total token count of the attachments.

    Turns are not deduplicated. Ties in ``turn`` are broken by role and content, and null turn
    numbers sort last. A null role, text or parts array is treated as empty. A null part type
    defaults to text, and unknown types are rendered as ``<|attachment|>``. Rows with a null
    ``conv_id`` are grouped into one conversation.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    pieces = F.transform(
        F.coalesce("parts", F.array()),
        lambda part: visitor.visit(part)
        .withField("type", part.type)
        .withField("uri", part.uri),
    )
    prepared_turns = turns.select(
        "conv_id",
        F.floor(turn / turns_per_segment).alias("segment"),
        turn.alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        pieces.alias("pieces"),
    )
    segments = _assemble_segments(_render_turns(prepared_turns, trained_roles))

    # Wrap conv_id in a struct, which is never null, to get a null-safe join key.
    join_key = F.struct("conv_id").alias("key")
    counts = prepared_turns.groupBy(join_key).agg(
        F.count_distinct("segment").alias("n_segments")
    )
    multi_segment = counts.filter(F.col("n_segments") > 1)
    joined = attach(
        segments.select(join_key, "*"), multi_segment, "key", ["segment"], "left"
    )
    return joined.drop("key").fillna({"n_segments": 1})


def _render_turns(turns: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    """Render each turn and compute its content and attachment offsets within the segment."""
    header = F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END))
    content = F.array_join("pieces.piece", "")
    turn_text = F.concat(header, content, F.lit(TURN_END))
    window = Window.partitionBy("conv_id", "segment").orderBy("turn", "role", "pieces")
    turn_end = F.sum(F.length(turn_text)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = turns.withColumn("end", turn_end - len(TURN_END))
    with_offsets = with_offsets.withColumn("start", F.col("end") - F.length(content))
    loss_span = F.when(F.col("role").isin(*trained_roles), F.struct("start", "end"))
    rendered_turn = F.struct(
        "start",
        turn_text.alias("written"),
        loss_span.alias("loss_span"),
        _locate_attachments(F.col("pieces"), F.col("start")).alias("attachments"),
    )
    return with_offsets.select("conv_id", "segment", rendered_turn.alias("turn"))


def _locate_attachments(pieces: Column, start: Column) -> Column:
    """Return the attachments and their spans when ``pieces`` are concatenated from ``start``."""

    def accumulate(acc: Column, piece: Column) -> Column:
        end = acc["at"] + F.length(piece["piece"])
        metadata = [piece[name].alias(name) for name in ("type", "uri", "tokens")]
        attachment = F.struct(acc["at"].alias("start"), end.alias("end"), *metadata)
        appended = F.when(
            piece["tokens"].isNotNull(), F.array_append(acc["found"], attachment)
        )
        return F.struct(
            end.alias("at"), appended.otherwise(acc["found"]).alias("found")
        )

    array_type = (
        "array<struct<start: long, end: long, type: string, uri: string, tokens: long>>"
    )
    initial = F.struct(start.alias("at"), F.array().cast(array_type).alias("found"))
    return F.aggregate(pieces, initial, accumulate)["found"]


def _assemble_segments(rendered_turns: DataFrame) -> DataFrame:
    grouped = rendered_turns.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    attachments = F.flatten("turns.attachments")
    zero = F.lit(0).cast("long")
    return grouped.select(
        "conv_id",
        "segment",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.written", "").alias("formatted"),
        F.array_compact("turns.loss_span").alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments["tokens"], zero, lambda acc, x: acc + x).alias(
            "attachment_tokens"
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into each turn's ``role`` and ``text``, preserving placeholders."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            unescape(F.split_part(turn, F.lit(ROLE_END), F.lit(n))) for n in (1, 2)
        )
        role = F.substr(role, F.lit(len(TURN_START) + 1))
        return F.struct(role.alias("role"), text.alias("text"))

    turns = F.split(formatted, re.escape(TURN_END))
    return F.transform(F.filter(turns, lambda turn: turn != ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text in ``loss_spans``, concatenated without a separator and unescaped."""
    return unescape(F.array_join(extract_span_texts(formatted, loss_spans), ""))
