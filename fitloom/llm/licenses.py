"""Rule-based licence detection by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalised and mapped to known licence sentence IDs.
The ID sequence is then matched against ordered rules. This runs as a single projection of Spark
expressions, without a shuffle.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.corpus import doc_id, let, sanitize_utf8
from fitloom.llm.license_rules import (
    CLAUSE_END_PATTERN,
    NEGATION_PATTERN,
    FAMILIES,
    GRANT_PATTERN,
    LICENSE_KEYWORDS,
    NAME_FIRST_PATTERN,
    LICENSE_NAME_PATTERNS,
    OTHER_GRANT,
    RULES,
    SENTENCE_PATTERNS,
    TITLE_SUFFIX,
    LicenseRule,
)

_COMMENT_PREFIX_PATTERN = r"(?m)^[ \t/*#;%>!<-]+"
# Rewrite a field such as "License: MIT" as the standalone sentence "licensed under MIT".
_LICENSE_FIELD_PATTERN = (
    r"""(?m)(?:^|(?<=[.,;|{(]))[ \t"'_:]*+(?:spdx-)?licen[cs]es?(?:-identifier|-expression)?"""
    r"""["'_* ]*+[:=]\s*+(.+)"""
)
_LICENSE_FIELD_REPLACEMENT = "\n\nlicensed under $1\n\n"
# A single line break is not a sentence boundary, since notices are usually line-wrapped.
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.|\bver\.|\binc\.|\bltd\.)\s|\n[ \t\r\f]*\n"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}+.]|(?<!\d)\.|\.(?!\d)"
_GRANTED_LICENSE_PATTERN = f"(?:{GRANT_PATTERN})(?: the terms of)?(.*?)(?={CLAUSE_END_PATTERN}|{GRANT_PATTERN}|$)"
_EMPTY_MATCHES_SQL = "CAST(array() AS array<struct<rank: int, license: string>>)"


def scan_licenses(
    docs_df: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Detect licences in each document's full text and return one row per document.

    - ``licenses``: all detected licences, in rule order;
    - ``license`` and ``family``: the most restrictive match, with ties going to the last by name;
    - ``sentence_ids``: the matched sentence IDs in text order, as evidence.

    Bare mentions, negated grants and references within another licence's terms are ignored. Grants
    and negations apply up to the end of their own clause. A grant of an unrecognised licence, or a
    known licence text with missing clauses, yields ``unknown``. Documents with no licence,
    including null or empty texts, get empty arrays and a null licence and family. Rows are not
    deduplicated, and long texts are not truncated.
    """
    texts_df = docs_df.select(doc_id(), F.lower(sanitize_utf8()).alias("text"))
    text = F.col("text")
    cleaned_text = F.regexp_replace(
        F.regexp_replace(text, _COMMENT_PREFIX_PATTERN, ""),
        _LICENSE_FIELD_PATTERN,
        _LICENSE_FIELD_REPLACEMENT,
    )
    sentences = F.split(cleaned_text, _SENTENCE_END_PATTERN)
    ids_per_sentence = F.transform(
        F.filter(sentences, _has_keyword),
        lambda sentence: let(_normalize_sentence(sentence), _classify_sentence),
    )
    sentence_ids = F.when(_has_keyword(text), F.flatten(ids_per_sentence)).otherwise(
        F.array()
    )
    classified_df = texts_df.select("doc_id", sentence_ids.alias("sentence_ids"))
    matched_df = classified_df.withColumn(
        "matches", _apply_rules(F.col("sentence_ids"), rules)
    )
    most_restrictive = F.array_max("matches")
    return matched_df.select(
        "doc_id",
        most_restrictive.license.alias("license"),
        F.get(F.lit(list(FAMILIES)), most_restrictive.rank).alias("family"),
        F.array_distinct("matches.license").alias("licenses"),
        "sentence_ids",
    )


def _has_keyword(text: Column) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in LICENSE_KEYWORDS))


def _normalize_sentence(sentence: Column) -> Column:
    normalized = F.replace(sentence, F.lit("licenc"), F.lit("licens"))
    normalized = F.regexp_replace(normalized, "(copyright ?)?©", "copyright ")
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(normalized, _NON_WORD_PATTERN, " "), " +", " "
        )
    )


def _classify_sentence(sentence: Column) -> Column:
    """Return matching sentence IDs. Multi-licence grants and run-on sentences can have several."""

    def extract_grant_ids(grant_text: Column) -> Column:
        after_grants = F.regexp_extract_all(grant_text, F.lit(_GRANTED_LICENSE_PATTERN))
        clauses = F.concat(
            after_grants, F.regexp_extract_all(grant_text, F.lit(NAME_FIRST_PATTERN))
        )
        patterns = {name: pattern for name, _, pattern in LICENSE_NAME_PATTERNS}
        names_per_clause = F.transform(
            clauses, lambda clause: _find_matching_patterns(clause, patterns)
        )
        license_names = F.array_distinct(F.flatten(names_per_clause))
        has_license_grant = grant_text.rlike(GRANT_PATTERN) & grant_text.contains(
            "licens"
        )
        fallback_ids = F.when(has_license_grant, F.lit([OTHER_GRANT])).otherwise(
            F.array()
        )
        return let(
            license_names,
            lambda names: F.when(F.size(names) > 0, names).otherwise(fallback_ids),
        )

    without_negated_grants = F.regexp_replace(sentence, NEGATION_PATTERN, "not")
    return F.concat(
        let(without_negated_grants, extract_grant_ids),
        _find_matching_patterns(sentence, SENTENCE_PATTERNS),
    )


def _find_matching_patterns(text: Column, patterns: dict[str, str]) -> Column:
    matches = (F.when(text.rlike(pattern), name) for name, pattern in patterns.items())
    return F.array_compact(F.array(*matches))


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order to the sentence IDs, encoded as ``<a><b>``, consuming each match."""

    def rule_to_struct(rule: LicenseRule) -> Column:
        rank = F.lit(FAMILIES.index(rule.family)).alias("rank")
        sequence = "".join(f"<{name}>" for name in rule.sentences)
        return F.struct(
            F.lit(sequence).alias("sequence"),
            F.lit(_build_consume_pattern(sequence, rule.through)).alias("used_up"),
            F.lit(rule.last_resort).alias("last_resort"),
            F.struct(rank, F.lit(rule.license).alias("license")).alias("outcome"),
        )

    def apply_rule(state: Column, rule: Column) -> Column:
        is_match = state.rest.contains(rule.sequence)
        is_match &= ~rule.last_resort | (F.size(state.found) == 0)
        next_state = F.struct(
            F.regexp_replace(state.rest, rule.used_up, F.lit("<>")).alias("rest"),
            F.concat(state.found, F.array(rule.outcome)).alias("found"),
        )
        return F.when(is_match, next_state).otherwise(state)

    sequence = F.concat(F.lit("<"), F.concat_ws("><", sentence_ids), F.lit(">"))
    initial_state = F.struct(
        sequence.alias("rest"), F.expr(_EMPTY_MATCHES_SQL).alias("found")
    )
    return F.aggregate(
        F.array(*map(rule_to_struct, rules)), initial_state, apply_rule
    ).found


def _build_consume_pattern(sequence: str, closing_ids: Sequence[str]) -> str:
    """Build a regex for the sequence, extended through a closing sentence if no title intervenes."""
    closing_patterns = (rf"\Q<{name}>\E" for name in closing_ids)
    body_patterns = (
        rf"(?:(?!{closing})<[^>]++(?<!{TITLE_SUFFIX})>)*+{closing}"
        for closing in closing_patterns
    )
    return rf"\Q{sequence}\E(?:{'|'.join(body_patterns)})?"
