"""Write the country and city tables as the XML files that :mod:`trovemart.geography.xml_import` reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemart.functions.text import parse_number
from trovemart.geography.xml_import import coordinate_text, parse_files
from trovemart.operators.skew import lookup_join
from trovemart.sources.files import read_whole_files
from trovemart.sources.operational import SCHEMAS
from trovemart.sources.store import Store, Table

# Countries with more cities than this are split across files, so file and task sizes do not grow with the table.
CITIES_PER_FILE = 2_000

EXPORTED_FILES = Table(
    "exported_xml",
    "file_text string",
    format="text",
    options={"maxRecordsPerFile": "1"},
)
UNEXPORTED_CITIES = Table("unexported_cities", SCHEMAS["city"])

_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>\n'
_INVALID_XML_CHARS = r"[^\t\n\r\x20-\uD7FF\uE000-\uFFFD\x{10000}-\x{10FFFF}]"
# XML parsers normalize raw tabs and line breaks in attributes to spaces. The ampersand must be escaped first.
_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}


def render_xml_files(
    countries: DataFrame, cities: DataFrame, cities_per_file: int = CITIES_PER_FILE
) -> DataFrame:
    """Render one or more XML documents per country as ``file_text``, omitting null and non-finite values."""
    geo = _render_element(
        "geo",
        F.concat_ws(
            "",
            _render_coordinate("lat", "latitude"),
            _render_coordinate("long", "longitude"),
        ),
    )
    attributes = {
        "ci_name": F.col("city_name"),
        "city_id": F.base64("city_id"),
        "post": F.col("postal_code"),
    }
    file_counts = cities.groupBy("country_code").agg(
        F.ceil(F.count("*") / cities_per_file).alias("files")
    )
    bucketed_cities = lookup_join(cities, file_counts, "country_code").select(
        F.col("country_code").alias("code"),
        F.pmod(F.xxhash64("city_id"), "files").alias("file"),
        _render_element("city", geo, **attributes).alias("city"),
    )
    cities_by_file = bucketed_cities.groupBy("code", "file").agg(
        F.array_join(F.sort_array(F.collect_list("city")), "\n").alias("cities")
    )
    empty_countries = countries.join(
        file_counts.withColumnRenamed("country_code", "code"), "code", "left_anti"
    )
    files = lookup_join(cities_by_file, countries, "code").unionByName(
        empty_countries, allowMissingColumns=True
    )
    content = F.coalesce("cities", F.lit(""))
    country = _render_element(
        "country", content, co_name=F.col("name"), sc=F.col("code"), lc=F.col("code3")
    )
    return files.select(
        F.concat(F.lit(_DECLARATION), _render_element("CountryList", country)).alias(
            "file_text"
        )
    )


def export_geography(
    store: Store,
    countries: DataFrame,
    cities: DataFrame,
    cities_per_file: int = CITIES_PER_FILE,
) -> None:
    """Overwrite the exported XML files and the table of cities skipped for having no matching country."""
    unmatched_cities = lookup_join(
        cities,
        countries.selectExpr("code AS country_code"),
        "country_code",
        "left_anti",
    )
    files = render_xml_files(countries, cities, cities_per_file)
    store.commit(
        EXPORTED_FILES.replace(files), UNEXPORTED_CITIES.replace(unmatched_cities)
    )


def read_exported_cities(store: Store) -> DataFrame:
    """Read the exported cities with their countries. A country without cities has an empty ``city_id``."""
    (folder,) = store.folders(EXPORTED_FILES)
    countries = parse_files(read_whole_files(store.spark, folder)).selectExpr(
        "explode(countries) AS country"
    )
    return countries.selectExpr(
        "country", "explode_outer(country.city) AS city"
    ).select(
        F.col("country.@sc").alias("country_code"),
        F.col("country.@lc").alias("code3"),
        F.col("country.@co_name").alias("country_name"),
        F.coalesce("city.@city_id", F.lit("")).alias("city_id"),
        F.col("city.@ci_name").alias("city_name"),
        parse_number(coordinate_text("lat")).alias("latitude"),
        parse_number(coordinate_text("long")).alias("longitude"),
        F.col("city.@post").alias("postal_code"),
    )


def _render_element(name: str, content: Column, **attributes: Column) -> Column:
    """Render an XML element, omitting null attributes. The result is null if ``content`` is null."""
    rendered_attributes = (
        F.concat(F.lit(f' {key}="'), _escape_xml(value), F.lit('"'))
        for key, value in attributes.items()
    )
    return F.concat(
        F.concat_ws("", F.lit(f"<{name}"), *rendered_attributes, F.lit(">")),
        content,
        F.lit(f"</{name}>"),
    )


def _escape_xml(text: Column) -> Column:
    text = F.regexp_replace(text, _INVALID_XML_CHARS, "")
    for character, reference in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(reference))
    return text


def _render_coordinate(name: str, column: str) -> Column:
    """Render a coordinate element formatted like ``4.731210000000000e+001``, adding a digit if needed to round-trip."""
    value = F.when(F.abs(column) < float("inf"), F.col(column))
    default_text, precise_text = (
        F.format_string(f"%.{digits}e", value) for digits in (15, 16)
    )
    text = F.when(default_text.try_cast("double") == value, default_text).when(
        value.isNotNull(), precise_text
    )
    return _render_element(name, F.regexp_replace(text, r"(?<=e[+-])(?=\d\d$)", "0"))
