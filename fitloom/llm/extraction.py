"""Extract the main text of web pages as a maximum-scoring subsequence (Pasternack and Roth, 2009).

Words get positive scores and tags get negative scores, and one linear scan finds the span with the
highest sum. Weights are learned from labelled pages. If a fraction p of the tokens of a given kind
is main text, the weight is -log(1 - p) for a word and log(p) for a tag. Words that are almost always
content therefore score highly, and tags that almost never are get a large penalty.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm import markup
from fitloom.llm.chunks import iter_chunks
from fitloom.llm.corpus import sanitize_utf8
from fitloom.llm.markup import TokenKind, Page, extract_block_texts

# Prior fraction of main text in each zone, weighted as _PRIOR_TOKENS labelled tokens.
_PRIOR_SHARES = {
    markup.ARTICLE: 0.98,
    markup.BESIDE: 0.01,
    markup.CORE: 0.9,
    markup.AROUND: 0.1,
    markup.INSET: 1e-6,
    markup.CLUTTER: 1e-6,
}
_NON_CONTENT_ZONES = (markup.INSET, markup.CLUTTER)
_PRIOR_TOKENS = 20
_KIND_COLUMNS = ("is_tag", "zone", "role", "form")
_TOKEN_COUNTS_SCHEMA = (
    "is_tag boolean, zone string, role string, form string, n_main long, n long"
)


@dataclass(frozen=True)
class TokenWeights:
    """Token scoring model. ``tallies`` maps each kind to its (main text, total) labelled counts."""

    tallies: Mapping[TokenKind, tuple[int, int]] = field(default_factory=dict)

    @cached_property
    def by_kind(self) -> dict[TokenKind, float]:
        weights = {}
        for kind in product((False, True), markup.ZONES, markup.ROLES, markup.FORMS):
            n_main, n = self.tallies.get(kind, (0, 0))
            p_main = (n_main + _PRIOR_TOKENS * _prior_share(kind)) / (n + _PRIOR_TOKENS)
            weights[kind] = math.log(p_main) if kind[0] else -math.log1p(-p_main)
        return weights

    def main_text(self, html: str) -> str:
        """Return the text of the blocks overlapping the top-scoring span, excluding boilerplate."""
        page = Page(html)
        zones, weights = page.zones(), self.by_kind
        scores = (
            weights[kind] * token.size
            for kind, token in zip(page.kinds(zones), page.tokens)
        )
        best_span = page.tokens[find_max_subarray(scores)]
        blocks = range(best_span[0].block, best_span[-1].block + 1) if best_span else ()
        content = (
            token
            for token, zone in zip(page.tokens, zones)
            if zone not in _NON_CONTENT_ZONES
        )
        return " ".join(
            extract_block_texts(
                token for token in content if token.block in blocks
            ).values()
        )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each row of ``pages``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space.
    Null, empty or boilerplate-only ``html`` produces an empty text. Ties go to the earliest span.
    Null ids and urls stay null, duplicate rows are preserved, and other columns are ignored. Pages
    of any length are parsed in full, in linear time and memory. No shuffle is required.

    The main text includes the headline, sections at any depth, lists, listings and data tables.
    Boilerplate is detected by its element, class, id or role, or by a leading English heading
    such as "Comments" or "Related posts".
    """
    rows = pages.select("page_id", "url", sanitize_utf8("html").alias("text"))
    texts = rows.mapInArrow(partial(_extract_text_batches, weights), rows.schema)
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def fit_token_weights(
    pages: DataFrame, sample_pages: int = 20_000, seed: int = 42
) -> TokenWeights:
    """Fit token weights on a seeded, deduplicated sample of about ``sample_pages`` rows.

    Labels come from ``main_text`` if that column exists and is not null, and otherwise from the
    article identified by the page's markup. Pages with neither are skipped. Each page is also
    counted with its semantic markup ignored, so the weights generalize to pages that lack it.
    """
    label = F.col("main_text") if "main_text" in pages.columns else F.lit(None)
    rows = pages.select(
        sanitize_utf8("html"), F.make_valid_utf8(label.cast("string")).alias("label")
    )
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), "html"), F.lit(max(pages.count(), 1)))
    sample = rows.filter(hash_bucket < sample_pages).distinct()
    counts = (
        sample.mapInArrow(_count_token_kinds, _TOKEN_COUNTS_SCHEMA)
        .groupBy(*_KIND_COLUMNS)
        .agg(F.sum("n_main"), F.sum("n"))
    )
    return TokenWeights({row[:4]: row[4:] for row in counts.collect()})


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first, shortest slice with the maximum sum; empty if no score is positive."""
    best_slice = slice(0, 0)
    max_sum = 0.0
    start = 0
    running_sum = 0.0
    for stop, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = stop, 0.0
        elif running_sum > max_sum:
            best_slice = slice(start, stop)
            max_sum = running_sum
    return best_slice


def _prior_share(kind: TokenKind) -> float:
    is_tag, zone, role, form = kind
    if is_tag and zone == markup.INSET:
        return _PRIOR_SHARES[markup.ARTICLE]
    if role == "title":
        return _PRIOR_SHARES[markup.CORE if zone == markup.AROUND else zone]
    return _PRIOR_SHARES[zone] * (0.1 if form == markup.LINKS else 1)


def _label_tokens(page: Page, zones: list[str], label: str | None) -> list[bool]:
    """Flag each token that is a word of the main text or a tag within it."""
    if label is None:
        return [
            zone == markup.ARTICLE or (zone == markup.INSET and token.text is None)
            for token, zone in zip(page.tokens, zones)
        ]
    main_blocks = _find_label_blocks(
        " ".join(label.split()), extract_block_texts(page.tokens)
    )
    span = range(min(main_blocks), max(main_blocks) + 1) if main_blocks else ()
    return [
        token.block in (main_blocks if token.text else span) for token in page.tokens
    ]


def _find_label_blocks(label: str, blocks: dict[int, str]) -> set[int]:
    """Find the blocks that make up the label, expanding outwards from the longest match."""
    by_length = sorted(blocks, key=lambda block_id: -len(blocks[block_id]))
    anchor = next(
        (block_id for block_id in by_length if blocks[block_id] in label), None
    )
    if anchor is None:
        return set()
    matched = {anchor}
    start = label.index(blocks[anchor])
    stop = start + len(blocks[anchor])
    for block_id, text in blocks.items():
        if block_id > anchor and label.startswith(f" {text}", stop):
            matched.add(block_id)
            stop += len(text) + 1
    for block_id, text in reversed(blocks.items()):
        if block_id < anchor and label.endswith(f"{text} ", 0, start):
            matched.add(block_id)
            start -= len(text) + 1
    return matched


def _count_token_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_main, n = Counter(), Counter()
    for chunk in iter_chunks(batches, "html"):
        for html, label in zip(chunk["html"].to_pylist(), chunk["label"].to_pylist()):
            page = Page(html)
            zones = page.zones()
            token_labels = _label_tokens(page, zones, label)
            for variant in (zones, page.zones(bare=True)) if any(token_labels) else ():
                for kind, token, is_main in zip(
                    page.kinds(variant), page.tokens, token_labels
                ):
                    n[kind] += token.size
                    n_main[kind] += token.size * is_main
    if n:
        rows = [
            dict(zip(_KIND_COLUMNS, kind), n_main=n_main[kind], n=n[kind]) for kind in n
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _extract_text_batches(
    weights: TokenWeights, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = pa.array(map(weights.main_text, chunk["text"].to_pylist()), pa.string())
        yield chunk.drop_columns("text").append_column("text", texts)
