"""Exact substring deduplication using suffix arrays built with prefix-free parsing.

1. Parse all texts into phrases, and anchor each ``min_bytes`` window at its longest phrase.
2. Prune windows whose anchor occurs at only one location in the corpus. This eliminates most text.
3. Extract the rest as pieces. Identical pieces are counted rather than shuffled repeatedly.
4. Shuffle pieces by anchor, which partitions the corpus's suffix order and colocates equal
   windows. Partitions are highly repetitive. Each is sorted using the suffix arrays of its
   dictionary and its parse, which makes equal windows adjacent.
5. For a skewed anchor with too many distinct pieces for one sort (e.g. a line on a third of all
   pages), subdivide its pieces, down to single windows if needed, and repeat steps 3 and 4 on them.

Hashes only determine how windows are grouped. Equality is checked on the bytes themselves.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.corpus import to_keyed_rows, let, row_key
from fitloom.llm.repeat_windows import (
    anchor_by_core,
    anchor_by_phrase,
    repeats_in_pieces,
)
from fitloom.llm.storage import Store, join_summary, scratch_tables, materialize
from fitloom.operators.columns import flatten_struct

# Maximum total bytes of one anchor's distinct pieces to sort together.
SORT_BYTES = 1 << 20
# A passage has over PASSAGE_WORDS words or, for scripts without spaces, at least PASSAGE_BYTES
# bytes. SEARCHED_BYTES is half that: the size of PASSAGE_WORDS three-letter words with spaces.
PASSAGE_WORDS = 50
PASSAGE_BYTES = 400
SEARCHED_BYTES = 200

_WINDOWS_PER_SLICE = 1 << 20
_LOCATIONS_SCHEMA = "key {}, start long, anchor long, recurs boolean, size long"
_REFINED_PIECES_SCHEMA = (
    "key binary, start long, anchor long, recurs boolean, piece binary, copies long"
)
_REPEATS_SCHEMA = "key binary, start long, stop long"
_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: bigint, stop: bigint>>)"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, sort_bytes: int = SORT_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first, those within one text and overlapping ones.
    Matches never cross document boundaries. Duplicate rows count as repeats of each other, and null
    text is treated as empty. Very long texts are searched in full, in overlapping 1 MB slices.
    Adds three columns:

    - ``removed_spans``: the maximal repeated byte ranges, as ``start`` and ``stop``;
    - ``kept_bytes``: the remaining bytes;
    - ``kept_text``: the remaining bytes as valid text, without partial characters at span edges.
    """
    return _to_output_rows(
        with_spans(to_keyed_rows(docs), find_repeats(docs, min_bytes, sort_bytes))
    )


def cut_passages(docs: DataFrame) -> DataFrame:
    """Like ``remove_repeats`` at 200 bytes, but only remove spans of over 50 words or 400+ bytes."""
    rows = with_spans(to_keyed_rows(docs), find_repeats(docs, SEARCHED_BYTES))
    return _to_output_rows(
        rows.withColumn(
            "spans", filter_passage_spans(F.col("row.text"), F.col("spans"))
        )
    )


def find_repeats(
    docs: DataFrame, length: int, sort_bytes: int = SORT_BYTES
) -> DataFrame:
    """Return ``key`` and the ``spans`` that ``remove_repeats`` removes, for affected documents."""
    if length < 2:
        raise ValueError("a repeat must have at least 2 bytes")
    with scratch_tables(docs.sparkSession) as store:
        return materialize(
            _search_repeats(
                _select_eligible_texts(docs, length), length, sort_bytes, store
            )
        )


def refine_repeats(docs: DataFrame, repeats: DataFrame, length: int) -> DataFrame:
    """Derive the ``find_repeats`` result for ``length`` from ``repeats`` found at a shorter length.

    Every occurrence of a longer repeat lies within a span of shorter repeats, so only the distinct
    span contents are searched. A span whose content occurs more than once is repeated in full.
    """
    long_spans = F.filter("spans", lambda span: span.stop - span.start >= length)
    locations = F.transform(
        long_spans,
        lambda span: _unanchored_location(span.start, span.stop - span.start),
    )
    candidate_locations = repeats.select("key", locations.alias("places")).filter(
        F.size("places") > 0
    )
    candidate_docs = _select_eligible_texts(docs, length).join(
        candidate_locations.hint("merge"), "key"
    )
    with scratch_tables(docs.sparkSession) as store:
        pieces = store(_extract_pieces(candidate_docs, F.col("places")))
        piece_counts = store(
            pieces.groupBy("piece").count().withColumn("key", _digest())
        )
        texts = piece_counts.select("key", F.col("piece").cast("string").alias("text"))
        full_repeats = piece_counts.filter("count > 1").select(
            "key", F.lit(0), F.length("piece")
        )
        partial_repeats = _search_repeats(texts, length, SORT_BYTES, store).join(
            full_repeats, "key", "left_anti"
        )
        return materialize(
            _map_spans_to_source(
                pieces,
                partial_repeats.select("key", F.inline("spans")).union(full_repeats),
            )
        )


def with_spans(keyed_rows: DataFrame, repeats: DataFrame) -> DataFrame:
    """Left join ``spans`` from ``repeats`` on ``key``. Unmatched rows get an empty array."""
    # Avoid a broadcast: this table grows with the corpus, and its compressed size does not bound
    # its size in memory.
    joined = keyed_rows.join(repeats.hint("merge"), "key", "left")
    return joined.withColumn("spans", F.coalesce("spans", F.expr(_EMPTY_SPANS_SQL)))


def filter_passage_spans(text: Column, spans: Column) -> Column:
    """Return the spans that are long enough to count as passages."""

    def is_passage(data: Column, span: Column) -> Column:
        start = span.start.cast("int")
        size = (span.stop - span.start).cast("int")
        n_words = F.regexp_count(
            F.substring(data, start + 1, size).cast("string"), F.lit(r"\S+")
        )
        return (size >= PASSAGE_BYTES) | (n_words > PASSAGE_WORDS)

    return let(
        _to_utf8_bytes(text),
        lambda data: F.filter(spans, lambda span: is_passage(data, span)),
    )


def remove_spans(text: Column, spans: Column) -> dict[str, Column]:
    """Remove ``spans`` from ``text`` and return the three columns that ``remove_repeats`` adds."""
    parts = let(_to_utf8_bytes(text), lambda data: _split_around_spans(data, spans))
    return {
        "removed_spans": spans,
        "kept_bytes": F.concat_ws("", parts).cast("binary"),
        "kept_text": F.concat_ws("", F.transform(parts, _strip_partial_utf8)),
    }


def _to_output_rows(rows: DataFrame) -> DataFrame:
    added_cols = remove_spans(F.col("row.text"), F.col("spans"))
    return flatten_struct(
        rows.withColumns(added_cols), "row", {name: F.col(name) for name in added_cols}
    )


def _select_eligible_texts(docs: DataFrame, length: int) -> DataFrame:
    return docs.filter(F.octet_length("text") >= length).select(row_key(), "text")


def _search_repeats(
    texts: DataFrame, length: int, sort_bytes: int, store: Store
) -> DataFrame:
    pieces = _find_candidate_pieces(texts, length, store)
    return _find_repeat_spans(pieces, length, (length // 12, 0), sort_bytes, store)


def _find_candidate_pieces(texts: DataFrame, length: int, store: Store) -> DataFrame:
    """Return the pieces whose anchor occurs more than once in the corpus, with their bytes."""
    last_window_start = (F.octet_length("text") - length).cast("long")
    slices = F.transform(
        F.sequence(F.lit(0), last_window_start, F.lit(_WINDOWS_PER_SLICE)),
        lambda start: _unanchored_location(
            start, F.lit(_WINDOWS_PER_SLICE + length - 1)
        ),
    )
    schema = _LOCATIONS_SCHEMA.format(texts.schema["key"].dataType.simpleString())
    locations = store(
        _extract_pieces(texts, slices).mapInArrow(
            partial(anchor_by_phrase, length), schema
        )
    )
    recurs = (F.count("*") > 1) | F.bool_or("recurs")
    recurring_anchors = (
        locations.groupBy("anchor").agg(recurs.alias("recurs")).filter("recurs")
    )
    candidate_locations = store(
        join_summary(locations, recurring_anchors, "anchor", store, "left_semi")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "size", "anchor"))).alias(
                "places"
            )
        )
    )
    pieces = _extract_pieces(
        texts.join(candidate_locations.hint("merge"), "key"), F.col("places")
    )
    return pieces.withColumns({"copies": F.lit(1), "recurs": F.lit(True)})


def _find_repeat_spans(
    pieces: DataFrame, length: int, slacks: Sequence[int], sort_bytes: int, store: Store
) -> DataFrame:
    """Return ``key`` and repeated ``spans`` for the pieces' sources (documents or larger pieces).

    Skewed anchors are subdivided recursively, using each value of ``slacks`` in turn. At slack 0,
    only equal windows share an anchor.
    """
    pieces = store(pieces)
    agg_exprs = F.sum("copies").alias("copies"), F.bool_or("recurs").alias("recurs")
    variants = store(
        pieces.groupBy("anchor", "piece").agg(*agg_exprs).withColumn("key", _digest())
    )
    anchor_sizes = variants.groupBy("anchor").agg(
        F.sum(F.length("piece")).alias("bytes")
    )
    skewed_anchors = store(
        anchor_sizes.filter((F.col("bytes") > sort_bytes) & F.lit(bool(slacks)))
    )

    piece_spans = _sort(variants.join(skewed_anchors, "anchor", "left_anti"), length)
    if not skewed_anchors.isEmpty():
        refined_pieces = (
            variants.join(skewed_anchors, "anchor", "left_semi")
            .withColumn("start", F.lit(0))
            .mapInArrow(
                partial(anchor_by_core, length, slacks[0]), _REFINED_PIECES_SCHEMA
            )
        )
        spans = _find_repeat_spans(
            refined_pieces, length, slacks[1:], sort_bytes, store
        )
        piece_spans = piece_spans.unionByName(spans.select("key", F.inline("spans")))
    return _map_spans_to_source(pieces, piece_spans)


def _map_spans_to_source(pieces: DataFrame, piece_spans: DataFrame) -> DataFrame:
    """Map piece-relative (digest, start, stop) spans to every source location of that piece."""
    source_locations = pieces.select("key", "start", _digest().alias("digest"))
    span = F.struct(F.expr("start + low AS start"), F.expr("start + high AS stop"))
    return (
        source_locations.join(piece_spans.toDF("digest", "low", "high"), "digest")
        .groupBy("key")
        .agg(let(F.sort_array(F.collect_set(span)), _merge_spans).alias("spans"))
    )


def _sort(variants: DataFrame, length: int) -> DataFrame:
    by_anchor = variants.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(partial(repeats_in_pieces, length), _REPEATS_SCHEMA)


def _extract_pieces(texts: DataFrame, locations: Column) -> DataFrame:
    """Explode each text into one row per location, with that location's bytes as ``piece``."""

    def extract_piece(data: Column, location: Column) -> Column:
        piece_bytes = F.substring(
            data, (location.start + 1).cast("int"), location.size.cast("int")
        )
        return location.dropFields("size").withField("piece", piece_bytes)

    pieces = let(
        _to_utf8_bytes(F.col("text")),
        lambda data: F.transform(locations, lambda loc: extract_piece(data, loc)),
    )
    return texts.select("key", F.inline(pieces))


def _unanchored_location(start: Column, size: Column) -> Column:
    """Build a location struct for a byte range that has no anchor yet."""
    return F.struct(start.alias("start"), size.alias("size"), F.lit(0).alias("anchor"))


def _digest() -> Column:
    return F.unhex(F.sha2("piece", 256))


def _to_utf8_bytes(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted, with no nested spans."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > F.get(spans, i - 1).stop)
    )
    last_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(F.get(spans, i + 1).start > span.stop, F.lit(True)),
    )
    return F.zip_with(
        first_spans,
        last_spans,
        lambda a, b: F.struct(a.start.alias("start"), b.stop.alias("stop")),
    )


def _split_around_spans(data: Column, spans: Column) -> Column:
    """Return the segments outside the spans, as strings that may not be valid UTF-8."""
    starts = F.array_prepend(spans.getField("stop").cast("array<int>"), 0)
    stops = F.array_append(spans.getField("start").cast("array<int>"), F.length(data))
    return F.zip_with(
        starts, stops, lambda a, b: F.substring(data, a + 1, b - a).cast("string")
    )


def _strip_partial_utf8(part: Column) -> Column:
    sanitized = F.btrim(F.make_valid_utf8(part), F.lit("\N{REPLACEMENT CHARACTER}"))
    return F.when(F.is_valid_utf8(part), part).otherwise(sanitized)
