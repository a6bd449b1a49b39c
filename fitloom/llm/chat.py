r"""Format conversations as training text with a loss mask, and parse them back, in native Spark.

Consecutive rows with the same role are merged into one turn::

    <turn>user<text>Hello.<text>Are you there?</turn>
    <turn>assistant<text>Yes.</turn>

Any of the three markers inside a role or text is escaped by adding a backslash after its ``<``:
``</turn>`` becomes ``<\/turn>``, which in turn becomes ``<\\/turn>``. All other content is
unchanged. This prevents turn injection and lets the rows round-trip losslessly.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.corpus import let, sanitize_utf8

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"
# Limit the rows per ``aggregate`` call, since each step copies the entire accumulator.
BLOCK_ROWS = 128

_MARKER_SUFFIX_PATTERN = r"(?=\\*+(?:/?turn|text)>)"
_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: int, length: int>>)"


def format_conversations(
    df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    segment_turns: int | None = None,
) -> DataFrame:
    """Format message rows as conversations with ``conv_id``, ``text`` and ``loss_spans`` columns.

    The input needs ``conv_id``, ``turn``, ``role`` and ``text``. Each span gives the zero-based
    ``start`` and the ``length``, in UTF-8 bytes, of one message from a role in ``trained_roles``.
    Rows are sorted by turn (nulls last), with ties broken by role and text. Duplicates are kept.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.

    Each conversation is collected into a single row. If that row could be too large, set
    ``segment_turns`` to emit one row per ``segment`` of that many turn numbers.
    """
    turn = F.col("turn")
    entry = F.struct(
        turn.isNull().alias("last"), turn, sanitize_utf8("role"), sanitize_utf8("text")
    )
    segment_cols = {"segment": F.floor(turn / segment_turns)} if segment_turns else {}
    group_keys = ["conv_id", *segment_cols]
    grouped_df = (
        df.select("conv_id", "turn", "role", "text")
        .withColumns(segment_cols)
        .groupBy(*group_keys)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    blocks = let(F.col("entries"), partial(_format_blocks, trained_roles))
    return grouped_df.select(*group_keys, blocks.alias("blocks")).select(
        *group_keys,
        F.concat_ws("", "blocks.text", F.lit(CLOSE)).alias("text"),
        let(F.col("blocks"), _collect_loss_spans).alias("loss_spans"),
    )


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute checksums for validation against the source.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` rows, each value followed by a
    newline. ``loss_chars`` and ``loss_sha256`` are the length and hash of all text in loss spans.
    """
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns(F.col("text")).alias("turns"),
        F.concat_ws("", extract_loss_texts(F.col("text"), F.col("loss_spans"))).alias(
            "trained"
        ),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    newline = F.lit("\n")
    serialized = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", serialized), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def parse_turns(formatted_text: Column) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each source row, in order."""

    def parse_messages(fields: Column) -> Column:
        role = _unescape(F.substr(fields[0], F.lit(len(OPEN) + 1))).alias("role")
        texts = F.slice(fields, 2, F.size(fields))
        return F.transform(
            texts, lambda text: F.struct(role, _unescape(text).alias("text"))
        )

    turns = F.split(formatted_text, CLOSE)
    return F.flatten(
        F.transform(turns, lambda turn: let(F.split(turn, TEXT), parse_messages))
    )


def extract_loss_texts(formatted_text: Column, loss_spans: Column) -> Column:
    """Extract the original, unescaped text of each loss span, in order."""

    def extract_spans(data: Column) -> Column:
        parts = F.transform(
            loss_spans, lambda span: F.substring(data, span.start + 1, span.length)
        )
        return F.transform(parts.cast("array<string>"), _unescape)

    return let(formatted_text.cast("binary"), extract_spans)


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, "<" + _MARKER_SUFFIX_PATTERN, r"<\\")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\" + _MARKER_SUFFIX_PATTERN, "<")


def _format_blocks(trained_roles: Sequence[str], entries: Column) -> Column:
    """Build ``text`` and ``spans`` for each block of rows. A turn may cross block boundaries."""

    def format_block(start: Column) -> Column:
        initial = F.struct(
            F.get(entries, start - 1).role.alias("role"),
            F.lit("").alias("text"),
            F.expr(_EMPTY_SPANS_SQL).alias("spans"),
        )
        # Access rows by index, since ``slice`` would unpack the entire array for every block.
        indices = F.sequence(start, F.least(start + BLOCK_ROWS, F.size(entries)) - 1)
        escaped = F.transform(
            indices, lambda i: entries[i].withField("text", _escape(entries[i].text))
        )
        return F.aggregate(
            escaped,
            initial,
            lambda block, entry: _append_entry(block, entry, trained_roles),
        )

    return F.transform(
        F.sequence(F.lit(0), F.size(entries) - 1, F.lit(BLOCK_ROWS)), format_block
    )


def _append_entry(block: Column, entry: Column, trained_roles: Sequence[str]) -> Column:
    """Append a row to the block's current turn if the ``role`` matches, or start a new turn."""
    close_marker = F.when(block.role.isNotNull(), CLOSE)
    new_turn = F.concat_ws(
        "", close_marker, F.lit(OPEN), _escape(entry.role), F.lit(TEXT)
    )
    markers = F.when(block.role == entry.role, TEXT).otherwise(new_turn)
    span = F.struct(
        (F.octet_length(block.text) + F.octet_length(markers)).alias("start"),
        F.octet_length(entry.text).alias("length"),
    )
    spans = F.when(
        entry.role.isin(*trained_roles), F.concat(block.spans, F.array(span))
    )
    return F.struct(
        entry.role.alias("role"),
        F.concat(block.text, markers, entry.text).alias("text"),
        spans.otherwise(block.spans).alias("spans"),
    )


def _collect_loss_spans(blocks: Column) -> Column:
    """Flatten the spans of all blocks, with offsets relative to the start of the first block."""

    def append_offset(acc: Column, block: Column) -> Column:
        return F.concat(
            acc, F.array(F.element_at(acc, -1) + F.octet_length(block.text))
        )

    def shift_spans(block: Column, offset: Column) -> Column:
        return F.transform(
            block.spans, lambda span: span.withField("start", offset + span.start)
        )

    offsets = F.slice(
        F.aggregate(blocks, F.array(F.lit(0)), append_offset), 1, F.size(blocks)
    )
    return F.flatten(F.zip_with(blocks, offsets, shift_spans))
