"""Flatten ``CountryList/country/city/geo`` XML files into staging tables or SQL insert scripts."""

from __future__ import annotations

from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemart.functions.text import (
    clean_name,
    escape_quotes,
    id_from_base64,
    parse_number,
    trim_white_space,
)
from trovemart.operators.frames import with_pushdown_barrier
from trovemart.operators.sizes import ensure_parallelism
from trovemart.sources.files import CHUNK_MARKER
from trovemart.sources.operational import SCHEMAS
from trovemart.sources.scratch import materialize
from trovemart.sources.shipping import ship_library
from trovemart.sources.store import Change, Store, Table

# Attribute marking an element that was opened in an earlier chunk of the same file.
CONTINUATION_MARKER = "trovemart-continued"
NOT_WELL_FORMED = "not_well_formed"
# All values are read as strings to preserve leading zeros in postal codes. The @ prefix marks an attribute.
XML_SCHEMA = f"""
    CountryList array<struct<country: array<struct<
        `@co_name`: string, `@sc`: string, `@lc`: string, `@{CONTINUATION_MARKER}`: string,
        city: array<struct<
            `@ci_name`: string, `@city_id`: string, `@post`: string,
            geo: array<struct<lat: array<string>, long: array<string>>>
        >>
    >>>>,
    _corrupt_record string
"""
XML_OPTIONS = {
    "attributePrefix": "@",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}
# Templates for the generated T-SQL statements.
COUNTRY_INSERT = "INSERT INTO country2 (code, code3, name) VALUES ('%s', '%s', '%s');"
CITY_INSERT = (
    """INSERT INTO city2 VALUES ((CAST('' AS XML).value('xs:base64Binary("%s")', 'VARBINARY(MAX)')), """
    """N'%s',%s,%s, '%s', '%s');"""
)

STAGED_COUNTRIES = Table("country2", f"file_name string, {SCHEMAS['country']}")
STAGED_CITIES = Table("city2", f"file_name string, {SCHEMAS['city']}")
UNREADABLE_FILES = Table("unreadable_xml", f"{SCHEMAS['geo_xml']}, problem string")
COUNTRY_SCRIPT = Table("country_inserts", "statement string", format="text")
CITY_SCRIPT = Table("city_inserts", "statement string", format="text")

# Content allowed around the XML root element: whitespace, comments and processing instructions.
_PADDING = r"(?:\s++|<!--.*?-->|<\?.*?\?>)*+"
_DECLARATION_ATTRIBUTE = r"""\s++{0}\s*+=\s*+(?:"(?:{1})"|'(?:{1})')"""
_DECLARATION = r"<\?xml{}(?:{})?(?:{})?\s*+\?>".format(
    _DECLARATION_ATTRIBUTE.format("version", r"1\.\d++"),
    _DECLARATION_ATTRIBUTE.format("encoding", r"[A-Za-z][\w.-]*+"),
    _DECLARATION_ATTRIBUTE.format("standalone", "yes|no"),
)
_PROLOG = rf"\A\uFEFF?+(?:{_DECLARATION})?+"
# Suffix of a chunk's file name. Captures the source file's error code, if any.
_PIECE_SUFFIX = rf"{CHUNK_MARKER}\d+(?::(\w+))?\z"
_OPENS_WITH_ROOT = rf"(?s)\A{_PADDING}<CountryList[\s/>]"
_CLOSES_WITH_ROOT = rf"(?s)<(?:/CountryList\s*+>|CountryList(?:\s[^<]*)?/>){_PADDING}\z"


def parse_files(files: DataFrame) -> DataFrame:
    """Parse files into ``file_name`` and nested ``countries``, or ``problem`` and ``file_text`` if invalid.

    ``from_xml`` ignores the root element's name and any content after the root, so each file is wrapped in an
    extra element to force a full parse. It also lacks DTD support, so the rare files that may have a DTD are first
    rewritten without it. Chunks of a valid large file are returned under the source file's name.
    """
    bodies = with_pushdown_barrier(
        ensure_parallelism(files, "file_name"),
        "body",
        F.regexp_replace("file_text", _PROLOG, ""),
    )
    may_have_dtd = F.col("file_text").contains("<!DOCTYPE")
    if not files.filter(may_have_dtd).isEmpty():
        ship_library(files.sparkSession)
        rewritten = F.arrow_udf(_apply_dtds, "string")(
            F.when(may_have_dtd, F.col("file_text"))
        )
        # Expat is lenient about XML declarations, so leave unrecognized ones in place to fail parsing below.
        should_rewrite = may_have_dtd & ~F.col("body").rlike(r"\A<\?xml\s")
        bodies = bodies.withColumn(
            "body", F.when(should_rewrite, rewritten).otherwise(F.col("body"))
        )
    wrapped = F.concat(F.lit("<whole-file>"), "body", F.lit("</whole-file>"))
    parsed = with_pushdown_barrier(
        bodies, "xml", F.from_xml(wrapped, XML_SCHEMA, XML_OPTIONS)
    )

    body = F.col("body")
    has_single_root = (
        (F.size("xml.CountryList") == 1)
        & body.rlike(_OPENS_WITH_ROOT)
        & body.rlike(_CLOSES_WITH_ROOT)
    )
    upstream_error = F.regexp_extract("file_name", _PIECE_SUFFIX, 1)
    error = F.when(upstream_error != "", upstream_error).when(
        F.col("xml._corrupt_record").isNotNull(), NOT_WELL_FORMED
    )
    validated = with_pushdown_barrier(
        parsed,
        "problem",
        error.when(has_single_root, None).otherwise("not_one_country_list"),
    )
    file_name = F.when(
        upstream_error == "", F.regexp_replace("file_name", _PIECE_SUFFIX, "")
    ).otherwise(F.col("file_name"))
    return validated.select(
        file_name.alias("file_name"),
        F.when(F.col("problem").isNull(), F.get("xml.CountryList", 0)["country"]).alias(
            "countries"
        ),
        "problem",
        F.when(F.col("problem").isNotNull(), F.col("file_text")).alias("file_text"),
    )


def countries(parsed: DataFrame) -> DataFrame:
    """Return ``file_name, code, code3, name`` for each country element, including those without cities."""
    return (
        _explode_countries(parsed)
        .filter(f"country.`@{CONTINUATION_MARKER}` IS NULL")
        .selectExpr(
            "file_name",
            "country.`@sc` AS code",
            "country.`@lc` AS code3",
            "country.`@co_name` AS name",
        )
    )


def coordinate_text(name: str) -> Column:
    """Return the text of the first ``lat`` or ``long`` element in ``city.geo``."""
    return F.get(F.flatten(F.array_compact(F.col("city.geo")[name])), 0)


def extract_raw_cities(parsed: DataFrame) -> DataFrame:
    """Extract the city table's columns from each city element as cleaned strings."""
    elements = _explode_countries(parsed).selectExpr(
        "file_name", "country.`@sc`", "explode(country.city) AS city"
    )
    return elements.select(
        "file_name",
        F.translate("city.@city_id", '"', "").alias("city_id"),
        clean_name(F.col("city.@ci_name")).alias("city_name"),
        coordinate_text("lat").alias("latitude"),
        coordinate_text("long").alias("longitude"),
        F.col("city.@post").alias("postal_code"),
        F.col("@sc").alias("country_code"),
    )


def cities(parsed: DataFrame) -> DataFrame:
    """Return a typed row for each city element. Unparseable ids and coordinates become null."""
    coordinates = {
        name: parse_number(trim_white_space(F.col(name)))
        for name in ("latitude", "longitude")
    }
    return extract_raw_cities(parsed).withColumns(
        {"city_id": id_from_base64(F.col("city_id")), **coordinates}
    )


def country_inserts(parsed: DataFrame) -> DataFrame:
    """Return ``file_name, statement`` with one INSERT statement per country element."""
    statement = F.format_string(
        COUNTRY_INSERT, *map(_escape_sql_string, ("code", "code3", "name"))
    )
    return countries(parsed).select("file_name", statement.alias("statement"))


def city_inserts(parsed: DataFrame) -> DataFrame:
    """Return ``file_name, statement`` with one INSERT statement per city element.

    Coordinates are interpolated without validation, which allows SQL injection. Only run scripts from trusted files.
    """
    id_and_name = map(_escape_sql_string, ("city_id", "city_name"))
    coordinates = map(_text_or_sql_null, ("latitude", "longitude"))
    statement = F.format_string(
        CITY_INSERT,
        *id_and_name,
        *coordinates,
        *map(_escape_sql_string, ("postal_code", "country_code")),
    )
    return extract_raw_cities(parsed).select("file_name", statement.alias("statement"))


def load_staging(store: Store, files: DataFrame) -> None:
    """Overwrite the city and country staging tables and the quarantine table of unreadable files."""
    parsed = materialize(parse_files(files))
    staging_changes = STAGED_CITIES.replace(cities(parsed)), STAGED_COUNTRIES.replace(
        countries(parsed)
    )
    store.commit(*staging_changes, _quarantine(parsed))


def write_script(store: Store, files: DataFrame, script: Table) -> DataFrame:
    """Overwrite ``COUNTRY_SCRIPT`` or ``CITY_SCRIPT`` and the quarantine table, and return the statements."""
    parsed = materialize(parse_files(files))
    statements = {COUNTRY_SCRIPT: country_inserts, CITY_SCRIPT: city_inserts}[script](
        parsed
    )
    store.commit(script.replace(statements), _quarantine(parsed))
    return statements


def _apply_dtds(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and _apply_dtd(text) for text in texts.to_pylist()], pa.string()
    )


def _apply_dtd(text: str) -> str:
    """Expand DTD entities and attribute defaults. Return malformed XML if the input is not well-formed.

    Expat does not fetch external entities, so they stay empty, and it rejects excessive entity expansion (XML bombs).
    """
    parser, parts = expat.ParserCreate(), []

    def handle_start_element(name: str, attributes: dict[str, str]) -> None:
        parts.append(
            f"<{name}{''.join(f' {key}={quoteattr(value)}' for key, value in attributes.items())}>"
        )

    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = lambda name: parts.append(f"</{name}>")
    parser.CharacterDataHandler = lambda content: parts.append(
        escape(content, {"\r": "&#13;"})
    )
    parser.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_ALWAYS)
    try:
        parser.Parse(text, True)
    except expat.ExpatError:
        return "<"
    return "".join(parts)


def _explode_countries(parsed: DataFrame) -> DataFrame:
    return parsed.select("file_name", F.explode("countries").alias("country"))


def _escape_sql_string(column: str) -> Column:
    return escape_quotes(F.coalesce(column, F.lit("")))


def _text_or_sql_null(column: str) -> Column:
    return F.when(trim_white_space(F.col(column)) != "", F.col(column)).otherwise(
        "NULL"
    )


def _quarantine(parsed: DataFrame) -> Change:
    return UNREADABLE_FILES.replace(parsed.filter(F.col("problem").isNotNull()))
