"""Chat formatting for conversations with typed content parts, using only built-in Spark functions.

A turn is rendered as `<turn><role>user</role>Hello <image 1></turn>` followed by a newline. Text
that resembles one of these markers is escaped with a backslash after its `<`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Schema of a content part. Each part type uses some of the fields and leaves the rest null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
ATTACHMENT_TYPES = ("image", "audio", "document")

# Matches a `<` that starts a marker or an escape, or could once the next text part is appended.
_NEEDS_ESCAPE = rf"<(?=\\|/?(?:turn|role|{'|'.join(ATTACHMENT_TYPES)}|[a-z]{{0,8}}\z))"


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct, for example `content_part("text", text=F.col("message"))`."""
    values = {"type": F.lit(part_type), **fields}
    return F.struct(
        *(
            values.get(name, F.lit(None)).cast(data_type).alias(name)
            for name, data_type in PART_FIELDS.items()
        )
    )


def escape(text: Column) -> Column:
    """Escape text so it is safe to place between markers. Null becomes an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _NEEDS_ESCAPE, r"<\\")


def unescape(text: Column) -> Column:
    """Reverse `escape`. Also works on a concatenation of escaped texts."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


@dataclass(frozen=True)
class PartVisitor:
    """Defines how each part type is rendered and how many tokens the model expands it to.

    Subclass it for a model that encodes a modality differently. An attachment whose size is missing
    or not positive expands to one token.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. A null or unknown type is treated as text."""
        cases = (
            F.when(part["type"] == part_type, getattr(self, f"visit_{part_type}")(part))
            for part_type in ATTACHMENT_TYPES
        )
        return F.coalesce(*cases, self.visit_text(part))

    def visit_text(self, part: Column) -> Column:
        return _piece("text", text=escape(part["text"]))

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            F.greatest(F.ceil(part[dimension] / self.patch_pixels), F.lit(0))
            for dimension in ("width", "height")
        )
        return _attachment("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        num_tokens = F.ceil(part["seconds"] * self.tokens_per_second)
        return _attachment("audio", part, num_tokens.try_cast("int"))

    def visit_document(self, part: Column) -> Column:
        return _attachment(
            "document", part, part["pages"].cast("long") * self.tokens_per_page
        )


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    target_role: str = "assistant",
    segment_turns: int = 256,
) -> DataFrame:
    """Render `(conv_id, turn, role, parts)` rows as training text, one row per `conv_id, segment`.

    A segment covers `segment_turns` consecutive turn numbers, so a typical conversation is one row
    and a very long one is split across tasks. Concatenating segments in order gives the full text.

    - `formatted`: the text, with the segment's attachments as placeholders numbered from 1.
    - `loss_spans`: `(start, end)` of each text part of `target_role`, in zero-based code points.
    - `attachments`: `(number, type, uri, start, tokens)` for each placeholder, in order.
    - `attachment_tokens`: the total number of tokens the placeholders expand to.

    Rows with the same turn number are all rendered, ordered by role and parts. Null turn numbers
    form a final null segment, and null `conv_id`s form one conversation. A null role, text, part
    or parts array is treated as empty. Empty input returns no rows, and other columns are ignored.
    """
    segment_window = Window.partitionBy("conv_id", "segment")
    running_window = segment_window.orderBy("turn_no", "piece_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    header = F.concat(F.lit("<turn><role>"), escape(F.col("role")), F.lit("</role>"))
    turn_pieces = F.concat(
        F.array(_piece("marker", text=header)),
        F.coalesce(F.transform("parts", visitor.visit), F.array()),
        F.array(_piece("marker", text=F.lit("</turn>\n"))),
    )
    placeholder = F.format_string("<%s %d>", "type", "number")
    pieces_df = (
        turns_df.select("conv_id", "turn", "role", "parts")
        .withColumn("segment", F.floor(F.col("turn") / segment_turns))
        .withColumn(
            "turn_no",
            F.row_number().over(segment_window.orderBy("turn", "role", "parts")),
        )
        .select("*", F.posexplode(turn_pieces).alias("piece_no", "piece"))
        .select("conv_id", "segment", "turn_no", "piece_no", "role", "piece.*")
        .withColumn("number", F.count("tokens").over(running_window))
        .withColumn("text", F.coalesce("text", placeholder))
        .withColumn("end", F.sum(F.length("text")).over(running_window))
        .withColumn("start", F.col("end") - F.length("text"))
    )
    is_target_text = (F.col("role") == target_role) & (F.col("type") == "text")
    attachment = F.struct("number", "type", "uri", "start", "tokens")
    return pieces_df.groupBy("conv_id", "segment").agg(
        F.array_join(_collect_sorted(F.struct("start", "text"))["text"], "").alias(
            "formatted"
        ),
        _collect_sorted(F.when(is_target_text, F.struct("start", "end"))).alias(
            "loss_spans"
        ),
        _collect_sorted(F.when(F.col("tokens").isNotNull(), attachment)).alias(
            "attachments"
        ),
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of `(role, text)`. Placeholders stay in the text."""

    def parse_turn(turn_text: Column) -> Column:
        fields = F.split(turn_text, "</?role>")
        return F.struct(
            unescape(fields[1]).alias("role"), unescape(fields[2]).alias("text")
        )

    return F.transform(F.array_remove(F.split(formatted, "</turn>\n"), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, in order and without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substring(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _piece(piece_type: str, **fields: Column) -> Column:
    field_types = {"text": "string", "uri": "string", "tokens": "long"}
    values = (
        fields.get(name, F.lit(None)).cast(data_type).alias(name)
        for name, data_type in field_types.items()
    )
    return F.struct(F.lit(piece_type).alias("type"), *values)


def _attachment(piece_type: str, part: Column, num_tokens: Column) -> Column:
    return _piece(piece_type, uri=part["uri"], tokens=F.greatest(num_tokens, F.lit(1)))


def _collect_sorted(values: Column) -> Column:
    return F.sort_array(F.collect_list(values))
