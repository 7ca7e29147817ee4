"""Licence detection by the digest of the normalized text, using only built-in Spark functions.

Copies of a licence differ in case, wrapping, punctuation, comment markers, list numbering, copyright statements, the
holder's name and a few spellings. Normalization removes these differences, broadly following the SPDX matching
guidelines, so detection is a hash join against a catalogue of digests. Matching is exact after normalization: a single
changed word, such as an added "not", prevents a match.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemart.llm.batches import ROW_KEY
from trovemart.llm.key_filter import split_by_keys
from trovemart.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    LONG_LICENSE_FINGERPRINTS,
    iter_license_texts,
)
from trovemart.operators.frames import with_pushdown_barrier, create_small_df
from trovemart.operators.sizes import broadcast_if_small
from trovemart.operators.skew import lookup_join
from trovemart.sources.scratch import materialize

# Spelling variants mapped to their standard form. Replacements are applied after spaces are removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyrightowner": "copyrightholder",
    "copyright\nowner": "copyright\nholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organisation": "organization",
    "whilst": "while",
    "wilful": "willful",
}
# Licences longer than NOTICE_LETTERS are also searched for at lines sharing their first OPENING_LETTERS characters.
OPENING_LETTERS, NOTICE_LETTERS = 10, 120

_LINE_PREFIX = r"^[^\p{L}\p{N}\n]*?"
# Line wrapping can also put "Copyright" at the start of a line of licence text, but then one of these words follows.
_COPYRIGHT = (
    r"(?:(?-i:C)opyright\b(?!\W*(?:notice|holder|owner|law|interest|licen|and\b))"
    r"|copyright[ \t]*(?:\(c\)|©|\d{4})|©|\(c\)\s*\d{4})"
)
# A copyright statement runs to the end of its line, or to where licence terms begin on that line.
_LICENSE_KEYWORDS = r"\b(?:all rights reserved|permission|redistribution|licen[cs]ed|released|distributed|spdx|this)\b"
_LIST_MARKER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t]+\S)"
IGNORED_PREFIX_PATTERN = (
    rf"{_LINE_PREFIX}(?:{_COPYRIGHT}.*?(?=$|{_LICENSE_KEYWORDS})|{_LIST_MARKER})"
)
# Matches clauses that name the copyright holder, capturing the words before the name.
HOLDER_PATTERN = (
    r"(neither\W+the\W+name\W+of\W).{1,200}?(?=\bnor\W+the\W+names)"
    r"|(software\W+is\W+provided\W+by\W).{1,200}?(?=\bas\W+is\b)"
    r"|(no\W+event\W+shall\W).{1,200}?(?=\bbe\W+liable)"
)
_RESERVED = "allrightsreserved"
_SCOPES = ("document", "passage", "paragraph", "line")
_CATALOGUE_SCHEMA = "license string, opening string, length int, digest string"

# From each line that starts with `opening`, hash as many whole lines as it takes to reach `length` characters.
_PASSAGE_DIGESTS = """transform(
    filter(sequence(1, size(lines)), at -> startswith(get(lines, at - 1), opening)),
    at -> aggregate(
        slice(lines, at, length),
        named_struct('letters', 0, 'count', 0),
        (run, line) ->
            if(run.letters < length, named_struct('letters', run.letters + length(line), 'count', run.count + 1), run),
        run -> sha2(array_join(slice(lines, at, run.count), ''), 256)))"""


def normalize_lines(text: Column) -> Column:
    """Normalize lines to lowercase alphanumerics with standard spelling, removing copyrights, holders and numbering."""
    text = F.lower(
        F.regexp_replace(
            F.concat(F.lit("\n"), text), f"(?imd){IGNORED_PREFIX_PATTERN}", ""
        )
    )
    text = F.replace(
        F.regexp_replace(text, f"(?s){HOLDER_PATTERN}", "$1$2$3"),
        F.lit("&"),
        F.lit("and"),
    )
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")
    for variant, standard in {
        **EQUIVALENT_SPELLINGS,
        f"\n{_RESERVED}": f"\n{_RESERVED}\n",
    }.items():
        text = F.replace(text, F.lit(variant), F.lit(standard))
    return text


def build_catalogue(licenses: DataFrame) -> DataFrame:
    """Build ``license, opening, length, digest`` from ``license, text``, dropping nulls and empty normalized texts."""
    normalized = with_pushdown_barrier(
        licenses.select("license", "text"), "lined", normalize_lines(F.col("text"))
    )
    canonical = (
        normalized.select(
            "license", _concat_normalized_lines(F.col("lined")).alias("text")
        )
        .dropna()
        .filter("text != ''")
    )
    fingerprint_exprs = (
        f"left(text, {OPENING_LETTERS}) AS opening",
        "length(text) AS length",
        "sha2(text, 256) AS digest",
    )
    return canonical.selectExpr("license", *fingerprint_exprs)


def builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license, text`` for common short licences, standard headers and one-line notices, by SPDX identifier."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*iter_license_texts()))), names=["license", "text"])
    )


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return the catalogue of :func:`builtin_licenses` and the common long licences."""
    return build_catalogue(builtin_licenses(spark)).unionByName(
        create_small_df(spark, LONG_LICENSE_FINGERPRINTS, _CATALOGUE_SCHEMA)
    )


def read_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Read ``license, text`` from a directory of files named ``IDENTIFIER.txt``, as in the SPDX licence list."""
    identifier = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    return spark.read.text(path, wholetext=True).select(
        identifier.alias("license"), F.col("value").alias("text")
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, full-text ``digest``, sorted ``licenses`` and widest match ``scope``.

    If the whole text is a known licence, only that licence is reported. Otherwise, to find embedded licences, headers
    and notices, each paragraph and line is looked up, as is each passage of whole lines with the prefix and length of
    a long licence. "All rights reserved" is reported only if no other licence is found. If two identifiers share a
    text, the one that sorts first is used. Without a match, as for null or empty text, ``licenses`` is empty and
    ``scope`` is null. Rows are deduplicated by id and text, and other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text"))
    texts = texts.withColumns(
        dict(zip(ROW_KEY, (F.xxhash64("text"), F.octet_length("text"))))
    )
    catalogue = materialize(catalogue)
    license_lookup = broadcast_if_small(
        catalogue.groupBy("digest").agg(F.min("license").alias("license"))
    )

    part_matches = materialize(_match_text_parts(texts, catalogue, license_lookup))
    candidates = part_matches.filter("whole IS NULL AND size(openings) > 0").select(
        *ROW_KEY, "openings", "matched"
    )
    passage_matches = materialize(
        _match_passages(
            texts, materialize(candidates.dropDuplicates(ROW_KEY)), license_lookup
        )
    )
    matches = lookup_join(part_matches, passage_matches, ROW_KEY, "left")

    detected = F.expr("sort_array(array_union(licenses, nvl(in_passages, array())))")
    effective = F.when(
        F.size(detected) > 1, F.array_remove(detected, ALL_RIGHTS_RESERVED)
    ).otherwise(detected)
    licenses = (
        F.when(F.col("whole").isNull(), effective)
        .otherwise(F.array("whole"))
        .alias("licenses")
    )
    scope_index = F.least(
        "widest", F.when(F.col("in_passages").isNotNull(), _SCOPES.index("passage"))
    )
    return matches.select(
        "doc_id",
        "digest",
        licenses,
        F.get(F.lit(list(_SCOPES)), scope_index).alias("scope"),
    )


def _concat_normalized_lines(normalized: Column) -> Column:
    """Concatenate lines, dropping "All rights reserved" as part of a copyright statement unless it is the only text."""
    stripped = F.replace(F.replace(normalized, F.lit(f"\n{_RESERVED}\n")), F.lit("\n"))
    return F.when(stripped != "", stripped).otherwise(
        F.replace(normalized, F.lit("\n"))
    )


def _match_text_parts(
    texts: DataFrame, catalogue: DataFrame, license_lookup: DataFrame
) -> DataFrame:
    """Return each text's ``digest``, full match (``whole``), paragraph and line matches, and prefix matches."""
    normalized = F.col("lined")
    paragraphs = F.split(
        F.replace(F.replace(normalized, F.lit("\n\n"), F.lit(" ")), F.lit("\n")), " "
    )
    parts_by_scope = F.array(
        F.array(_concat_normalized_lines(normalized)),
        F.array(),
        paragraphs,
        F.split(normalized, "\n"),
    )
    key_cols = ["doc_id", *ROW_KEY]
    parts = with_pushdown_barrier(texts, "lined", normalize_lines(F.col("text")))
    parts = parts.select(
        *key_cols, F.posexplode(parts_by_scope).alias("level", "parts")
    )
    parts = parts.select(*key_cols, "level", F.explode("parts").alias("part")).filter(
        "level = 0 OR part != ''"
    )
    digests = parts.selectExpr(
        *key_cols,
        "level",
        "sha2(part, 256) digest",
        f"left(part, {OPENING_LETTERS}) opening",
    )

    long_licenses = catalogue.filter(F.col("length") > NOTICE_LETTERS).groupBy(
        "opening"
    )
    prefix_lookup = broadcast_if_small(
        long_licenses.agg(F.collect_set("length").alias("lengths"))
    )
    matches = digests.join(license_lookup, "digest", "left").join(
        prefix_lookup, "opening", "left"
    )
    return (
        matches.filter("level = 0 OR license IS NOT NULL OR lengths IS NOT NULL")
        .groupBy(*key_cols)
        .agg(
            F.expr("max(if(level = 0, digest, NULL)) AS digest"),
            F.expr("max(if(level = 0, license, NULL)) AS whole"),
            F.expr("collect_set(license) AS licenses"),
            F.expr("collect_set(if(license IS NULL, NULL, digest)) AS matched"),
            F.expr("min(if(license IS NULL, NULL, level)) AS widest"),
            F.expr(
                "collect_set(if(lengths IS NULL, NULL, struct(opening, lengths))) AS openings"
            ),
        )
    )


def _match_passages(
    texts: DataFrame, candidates: DataFrame, license_lookup: DataFrame
) -> DataFrame:
    """Find passage matches (``in_passages``) in the few texts with a prefix match. Only those texts are shuffled."""
    candidate_texts, _ = split_by_keys(texts.drop("doc_id"), candidates)
    lines = F.array_remove(
        F.array_remove(F.split(normalize_lines(F.col("text")), "\n"), ""), _RESERVED
    )
    normalized = with_pushdown_barrier(
        candidate_texts.dropDuplicates(ROW_KEY).join(candidates, ROW_KEY),
        "lines",
        lines,
    )
    exploded = normalized.selectExpr("*", "inline(openings)").withColumn(
        "length", F.explode("lengths")
    )
    digests = exploded.selectExpr(
        *ROW_KEY, f"explode(array_except({_PASSAGE_DIGESTS}, matched)) AS digest"
    )
    return (
        digests.join(license_lookup, "digest")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("license").alias("in_passages"))
    )
