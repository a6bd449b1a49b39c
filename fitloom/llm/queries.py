"""Queries that run each operator on a full corpus table, as functions of (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.corpus import read_corpus_table, row_key
from fitloom.llm.decontamination import find_contamination
from fitloom.llm.divergence import find_distinctive_terms, compute_pair_divergences
from fitloom.llm.extraction import extract_main_text, fit_token_weights
from fitloom.llm.jaccard import jaccard_join
from fitloom.llm.language import fit_language_identifier
from fitloom.llm.licenses import scan_licenses
from fitloom.llm.packing import pack_pieces
from fitloom.llm.quality import evaluate_quality
from fitloom.llm.repeats import (
    SEARCHED_BYTES,
    remove_spans,
    find_repeats,
    refine_repeats,
    filter_passage_spans,
    with_spans,
)
from fitloom.llm.sharding import shuffle_into_shards
from fitloom.llm.term_profiles import profile_sources
from fitloom.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from fitloom.llm.toxicity import fit_toxicity_model, score_toxicity
from fitloom.llm.whitening import fit_whitening

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 0
REPEAT_BYTES = 400
SHARDS = 24
# Embeddings are quantized to integers, with GRID_STEPS steps per unit and zero point GRID_ORIGIN.
COMPONENTS = 16
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000

TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS text FROM documents
), parts AS MATERIALIZED (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(text, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
), placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT row_id, place, word || ' ' || lead(word, 1) OVER ahead || ' ' || lead(word, 2) OVER ahead
        || ' ' || lead(word, 3) OVER ahead || ' ' || lead(word, 4) OVER ahead AS five
    FROM placed WINDOW ahead AS (PARTITION BY row_id ORDER BY place)
), repeated AS (
    SELECT row_id, place FROM windows WHERE five IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_id, five) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place) AS n
    FROM (SELECT row_id, unnest(range(place, place + 5)) AS place FROM repeated) GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (row_id)
"""

SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, coalesce(lang, '') AS lang,
        coalesce(source, '') AS source, translate(coalesce(text, ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), used AS MATERIALIZED (
    SELECT row_id, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 5)
        // sum(count(*) + 5) OVER (PARTITION BY lang) AS q
    FROM used GROUP BY lang, term HAVING count(DISTINCT row_id) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), rated AS MATERIALIZED (
    SELECT lang, source, term, q, count(row_id) AS n, 1 + 1000000000::HUGEINT * (count(row_id) + 5)
        // sum(count(row_id) + 5) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang) LEFT JOIN used USING (lang, source, term)
    GROUP BY lang, source, term, q
), differences AS (
    SELECT lang, a.source, b.source AS item, abs(a.p - b.p) AS f
    FROM rated a JOIN rated b USING (lang, term)
    UNION ALL SELECT lang, a.source, b.source, 0 FROM sources a JOIN sources b USING (lang)
), items AS (
    SELECT lang, source, 'pair' AS part, item, sum(f)::BIGINT AS value
    FROM differences WHERE source <> item GROUP BY lang, source, item
    UNION ALL SELECT lang, source, 'term', term, (p - q)::BIGINT FROM rated WHERE n > 0 AND p > q
)
SELECT *,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    predictions = fit_language_identifier(docs.filter(~held_out)).transform(docs)
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "cross_entropy", "rejected"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings from each document and report the results of two rules.

    ``n_removed``, ``n_spans`` and ``kept_sha256`` match ``remove_repeats`` at 400 bytes. ``text``
    and ``has_repeats`` match ``cut_passages``, which also removes shorter spans of over 50 words.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    text, spans = F.col("text"), F.col("spans")
    short_repeats = find_repeats(docs, SEARCHED_BYTES)
    long_repeats = refine_repeats(docs, short_repeats, REPEAT_BYTES)
    rows = with_spans(docs.select(row_key(), "doc_id", "text"), short_repeats)
    rows = rows.withColumn("passages", filter_passage_spans(text, spans)).drop("spans")
    rows = with_spans(rows, long_repeats).withColumns(remove_spans(text, spans))
    n_bytes = F.octet_length(_text()).cast("long")
    return rows.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        remove_spans(text, F.col("passages"))["kept_text"].alias("text"),
        (F.size("passages") > 0).alias("has_repeats"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS, END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"),
        SEQUENCE_TOKENS,
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into 24 shards of equal row count."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return shuffle_into_shards(docs, SHARDS).select(
        "doc_id",
        (F.octet_length(_text()).cast("long") + 8).alias("size"),
        F.crc32(_text().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and rule results, with cutoffs calibrated per language."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = evaluate_quality(docs, labels)
    return results.select("doc_id", *metric_cols, "base_failed", "kept", "failed_rules")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that appear in each document, verbatim or paraphrased."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of 80% of the documents."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, folds=5)
    scores = score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~held_out)))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out, "score", predicted)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_token_weights(pages.select("html")))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergences per language, and each source's overrepresented terms."""
    profiles = profile_sources(read_corpus_table(spark, data_dir, "documents"))

    def to_output_schema(
        part_name: str, df: DataFrame, item_col: str, value_col: str
    ) -> DataFrame:
        columns = (
            F.lit(part_name).alias("part"),
            F.col(item_col).alias("item"),
            F.col(value_col).alias("value"),
        )
        return df.select("lang", "source", *columns, "rank")

    pairs = to_output_schema(
        "pair", compute_pair_divergences(profiles), "other", "distance"
    )
    return pairs.unionByName(
        to_output_schema("term", find_distinctive_terms(profiles), "term", "excess")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding and return its first 16 whitened components.

    ``deviation`` is the exact squared distance from the mean times n squared, or null on 64-bit
    overflow. Rows with a value that is non-finite or too large to quantize are dropped.
    """

    def quantize(value: Column) -> Column:
        scaled = GRID_STEPS * value.cast("double")
        return F.when(
            F.abs(scaled) < 2.0**63, F.try_add(F.floor(scaled), F.lit(GRID_ORIGIN))
        )

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    quantized = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    whitening = fit_whitening(quantized, COMPONENTS)
    n = F.lit(whitening.n).cast("long")
    sums = F.lit([str(total) for total in whitening.sums]).try_cast("array<long>")
    offsets = F.zip_with(
        "embedding", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s)
    )
    squares = F.transform(offsets, lambda offset: F.try_multiply(offset, offset))
    quantized = quantized.withColumn(
        "deviation", F.aggregate(squares, F.lit(0).cast("long"), F.try_add)
    )
    whitened = whitening.transform(quantized, keep=["vec_id", "deviation"])
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(whitening.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(whitening.identity_error).alias("identity_error"),
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Flag rows in the holdout fold by ``doc_id`` checksum. Null IDs are never held out."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold).alias("held_out")


def _text() -> Column:
    return F.coalesce("text", F.lit(""))
