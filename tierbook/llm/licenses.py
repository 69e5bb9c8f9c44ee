"""Licence detection by matching digests of canonical text.

Copies of a licence differ in case, punctuation, line wrapping, comment markers, list numbering, copyright lines and
spelling. Canonicalization removes these differences, so detection is an equi-join on the digest. There is no fuzzy
matching: a licence with a modified clause does not match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.llm.columns import let, row_key, text_or_empty
from tierbook.operators.staging import materialize

# Licence usage terms, ordered from least to most restrictive.
TERMS = ("public_domain", "permissive", "share_alike", "restricted", "reserved")

# Maps spelling variants to their canonical form. Entries have no spaces because whitespace is stripped first.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
}

# Catalogues with up to this many entries (about 200 bytes each) are broadcast.
MAX_BROADCAST_ENTRIES = 200_000

_COMMENT_PREFIX = r"^[^\p{L}\p{N}©]*+"
_YEAR = r"(?:\d{4}|[<\[{](?:year|yyyy))"
_COPYRIGHT_LINE = (
    rf"{_COMMENT_PREFIX}(?:copyright:?\s*+(?:\(c\)|©|{_YEAR})|©|c\)\s*+{_YEAR})"
)
_LIST_NUMBER = rf"{_COMMENT_PREFIX}(?:\d{{1,2}}|[a-z]|[ivx]{{2,4}})[.)]\s++(?=\S)"
_ALL_RIGHTS_RESERVED = "allrightsreserved"


def _canonicalize_lines(text: Column) -> Column:
    """Split text into lowercase alphanumeric lines. Copyright lines keep only their "all rights reserved" notice."""

    def canonicalize_line(line: Column) -> Column:
        rights_notice = F.when(
            line.contains("all rights reserved"), _ALL_RIGHTS_RESERVED
        ).otherwise("")
        stripped = F.regexp_replace(
            F.regexp_replace(line, _LIST_NUMBER, ""), r"[^\p{L}\p{N}&]+", ""
        )
        return F.when(line.rlike(_COPYRIGHT_LINE), rights_notice).otherwise(
            F.replace(stripped, F.lit("&"), F.lit("and"))
        )

    return F.transform(F.split(F.lower(text), "\n"), canonicalize_line)


def _join_canonical_lines(lines: Column, separator: str = "") -> Column:
    """Join canonical lines, dropping "all rights reserved" as copyright boilerplate unless it is the only content."""
    body = F.array_join(F.array_remove(lines, _ALL_RIGHTS_RESERVED), separator)
    return let(
        body,
        lambda text: F.when(text == "", F.array_join(lines, separator)).otherwise(text),
    )


def _hash_canonical_text(canonical_text: Column) -> Column:
    def normalize_spelling(text: Column, variant: str) -> Column:
        return F.replace(text, F.lit(variant), F.lit(EQUIVALENT_SPELLINGS[variant]))

    return F.sha2(reduce(normalize_spelling, EQUIVALENT_SPELLINGS, canonical_text), 256)


def _extract_passages(lines: Column) -> Column:
    """Return `(scope, number, canonical)` structs for the full text, each paragraph (if several) and each line."""

    def enumerate_passages(scope: str, parts: Column) -> Column:
        return F.transform(
            parts,
            lambda part, i: F.struct(
                F.lit(scope).alias("scope"), i.alias("number"), part.alias("canonical")
            ),
        )

    paragraphs = F.transform(
        F.split(_join_canonical_lines(lines, "\n"), "\n\n+"),
        lambda part: F.replace(part, F.lit("\n")),
    )
    paragraphs_if_multiple = let(
        paragraphs, lambda parts: F.filter(parts, lambda _: F.size(parts) > 1)
    )
    return F.concat(
        enumerate_passages("text", F.array(_join_canonical_lines(lines))),
        enumerate_passages("paragraph", paragraphs_if_multiple),
        enumerate_passages("line", lines),
    )


def compute_license_digests(catalogue: DataFrame) -> DataFrame:
    """Return distinct `digest`, `license_id` and `terms` rows, skipping entries with a null ID or empty canonical text."""
    canonical_text = let(
        _canonicalize_lines(text_or_empty()), _join_canonical_lines
    ).alias("canonical")
    valid_entries = catalogue.select("license_id", "terms", canonical_text).filter(
        "license_id IS NOT NULL AND canonical != ''"
    )
    digests = valid_entries.select(
        _hash_canonical_text(F.col("canonical")).alias("digest"), "license_id", "terms"
    ).distinct()
    return materialize(digests.hint("rebalance"), "license-digests")


def scan_licenses(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each document's full text, complete paragraphs and complete lines against a licence catalogue.

    Returns one row per document with `doc_id`, the `digest` of its canonical text, `text_license` (the full-text match,
    taking the lowest licence ID on a tie), all matched `licenses`, `terms` (from the full-text match, or else the most
    restrictive match) and `findings` (each match with its scope and index).

    Documents with no match, including null and empty texts, get empty arrays and null `terms`. Rows are deduplicated
    by ID and text, and null IDs are preserved. Long texts are not truncated. Empty input returns no rows, and extra
    columns are ignored.
    """
    passages = docs.select(
        row_key(),
        F.inline(let(_canonicalize_lines(text_or_empty()), _extract_passages)),
    )
    is_full_text = F.col("scope") == "text"
    is_match = F.isnotnull("license_id")
    hashed_passages = passages.filter(
        is_full_text | (F.col("canonical") != "")
    ).withColumn("digest", _hash_canonical_text(F.col("canonical")))
    strictness = F.array_position(F.lit(list(TERMS)), F.col("terms"))
    license_digests = compute_license_digests(catalogue)
    return (
        hashed_passages.drop("canonical")
        .join(
            license_digests.hint(
                "broadcast"
                if license_digests.count() <= MAX_BROADCAST_ENTRIES
                else "shuffle_hash"
            ),
            "digest",
            "left",
        )
        .filter(is_full_text | is_match)
        .groupBy("row_key")
        .agg(
            F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
            F.min(F.when(is_full_text, F.col("license_id"))).alias("text_license"),
            F.sort_array(F.collect_set("license_id")).alias("licenses"),
            F.max_by(
                "terms", F.struct(is_match, is_full_text, strictness, "terms")
            ).alias("terms"),
            F.sort_array(
                F.collect_set(
                    F.when(is_match, F.struct("scope", "number", "license_id"))
                )
            ).alias("findings"),
        )
        .select(
            "row_key.doc_id", "digest", "text_license", "licenses", "terms", "findings"
        )
    )
