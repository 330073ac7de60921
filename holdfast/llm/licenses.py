"""Licence detection by sentence matching in pure Spark SQL (German et al., 2010)."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.constants import typed_literal
from holdfast.llm.columns import evaluate_once, restore_columns, stash_columns
from holdfast.llm.license_rules import (
    CATEGORIES,
    GRANTED_RULES,
    KEYWORDS,
    ALL_RIGHTS_RESERVED_RULE,
    SENTENCE_KEYWORDS,
    SENTENCE_PATTERNS,
    TEXT_RULES,
    LicenseRule,
)

# A single line break does not end a sentence, since notices are wrapped; nor does "v." or "ver.".
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)(?<!\bver\.)\s|\n[^\p{L}\p{N}\n]*+\n"
# Regex replacements applied in order to normalise a lowercase sentence.
_NORMALISATION_RULES = (
    (r"lizenz\b|licencia\b", "license"),
    ("licenc", "licens"),
    (r"(?<=\d)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)|[^\p{L}\p{N}. ]+", " "),
    (r"(?:\b|(?<=pl))(?:version|ver|v) *(?=\d)|(?<=pl)(?=\d)", " "),
    (" {2,}", " "),
)
# Placeholder tokens for unmatched text and for the end of a sentence.
_OTHER_WORDS, _FULL_STOP = "_", "/"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan each document's full text and add the granted ``licenses`` and ``license_category``.

    Each sentence is normalised and mapped to identifiers of known phrases. The ordered rules in
    :mod:`holdfast.llm.license_rules` then match identifier sequences, which are reported in
    ``license_evidence``. Matching ignores line wrapping, comment markers and case, and excludes
    licences that are denied or merely mentioned. Grants may be in English, German, French or
    Spanish.

    ``licenses`` is sorted and uses SPDX identifiers when the notice is specific enough. The
    category is the most restrictive one granted. It falls back to ``proprietary`` if all rights
    are reserved, and otherwise to ``none``, including for null or empty text. Rows are processed
    independently without a shuffle, so other columns and duplicate rows do not affect the result.
    """
    sequence = evaluate_once(
        F.lower("text"),
        lambda text: F.when(
            _contains_any(text, KEYWORDS), _to_identifier_sequence(text)
        ).otherwise(""),
    )
    scanned_df = stash_columns(docs, matches=evaluate_once(sequence, _match_licenses))
    matches = F.col("matches")
    categories = [*CATEGORIES, ALL_RIGHTS_RESERVED_RULE.category]
    matched_categories = [
        F.when(F.array_contains(matches["category"], name), name) for name in categories
    ]
    return restore_columns(
        scanned_df,
        docs,
        licenses=F.sort_array(F.array_distinct(matches["license"])),
        license_category=F.coalesce(*matched_categories, F.lit("none")),
        license_evidence=F.array_distinct(matches["evidence"]),
    )


def _contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """Check for any keyword, as a cheap prefilter that skips most documents and sentences."""
    return F.exists(F.lit(list(keywords)), lambda keyword: text.contains(keyword))


def _to_identifier_sequence(text: Column) -> Column:
    """Convert lowercase text to its sentence identifiers, in order, each followed by a space."""
    known_phrase_pattern = (
        rf"(?<!\S)(?:{_build_alternation(SENTENCE_PATTERNS.values())})(?!\S)"
    )
    pattern_ids = typed_literal(list(SENTENCE_PATTERNS), "array<string>")

    def lookup_identifier(part: Column) -> Column:
        return pattern_ids[_first_match_index(part, SENTENCE_PATTERNS.values())]

    def encode_sentence(sentence: Column) -> Column:
        for pattern, replacement in _NORMALISATION_RULES:
            sentence = F.regexp_replace(sentence, pattern, replacement)
        parts = F.split(
            F.regexp_replace(F.trim(sentence), known_phrase_pattern, "|$0|"),
            r" ?\|(?: \|)? ?",
        )
        parts = F.filter(parts, lambda part: part != "")
        identifiers = F.array_append(F.transform(parts, lookup_identifier), _FULL_STOP)
        return F.array_join(identifiers, " ", _OTHER_WORDS)

    def prefilter_and_encode(sentence: Column) -> Column:
        placeholder = f"{_OTHER_WORDS} {_FULL_STOP}"
        return F.when(
            _contains_any(sentence, SENTENCE_KEYWORDS), encode_sentence(sentence)
        ).otherwise(placeholder)

    encoded_sentences = F.transform(
        F.split(text, _SENTENCE_END_PATTERN), prefilter_and_encode
    )
    return F.concat(F.array_join(encoded_sentences, " "), F.lit(" "))


def _match_licenses(sequence: Column) -> Column:
    """Return the ``license``, ``category`` and ``evidence`` of each rule match in the sequence."""
    license_name_pattern = _build_alternation(rule.sequence for rule in GRANTED_RULES)
    grants = _find_all(sequence, f"grant (?:(?:{license_name_pattern})(?:or )?){{1,8}}")
    grant_matches = _apply_rules(GRANTED_RULES, F.array_join(grants, ""))
    return F.concat(grant_matches, _apply_rules(TEXT_RULES, sequence))


def _apply_rules(rules: Sequence[LicenseRule], sequence: Column) -> Column:
    """Return non-overlapping rule matches, using the first matching rule at each position."""
    patterns = [rule.sequence for rule in rules]
    rule_labels = [
        {"license": rule.license, "category": rule.category} for rule in rules
    ]
    rule_labels = typed_literal(
        rule_labels, "array<struct<license: string, category: string>>"
    )
    return F.transform(
        _find_all(sequence, _build_alternation(patterns)),
        lambda match: rule_labels[_first_match_index(match, patterns)].withField(
            "evidence", F.rtrim(match)
        ),
    )


def _find_all(sequence: Column, pattern: str) -> Column:
    return F.regexp_extract_all(sequence, F.lit(rf"(?<!\S)(?:{pattern})"), 0)


def _first_match_index(text: Column, patterns: Iterable[str]) -> Column:
    """Return the index of the first pattern that matches the whole text, or null if none does."""
    match_index = F.when(text.isNull(), None)
    for index, pattern in enumerate(patterns):
        match_index = match_index.when(text.rlike(f"^(?:{pattern})$"), index)
    return match_index


def _build_alternation(patterns: Iterable[str]) -> str:
    return "|".join(f"(?:{pattern})" for pattern in patterns)
