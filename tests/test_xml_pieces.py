"""Parsing XML files in chunks produces the same rows and quarantined files as parsing them whole."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import write_sources
from tests.test_geography import (
    EDGE_CASE_FILES,
    SIMPLE_XML,
    in_country,
    read_typed_cities,
)
from trovemart.geography import xml_import
from trovemart.geography.xml_pieces import split_large_files, read_xml_files
from trovemart.operators.frames import create_small_df
from trovemart.plans import geography
from trovemart.sources.files import CHUNK_MARKER, land_files, read_whole_files
from trovemart.sources.operational import SCHEMAS, Sources
from trovemart.sources.scratch import materialize

CITY = '<city ci_name="É {}"><geo><lat>1</lat><long>2</long></geo></city>'
CITIES = "".join(map(CITY.format, range(6)))
# Synthetic files that contain false split points or are malformed in a later chunk.
TRICKY_FILES = {
    **EDGE_CASE_FILES,
    "comment": in_country(
        f"{CITIES}<!-- </country><country sc='XB'> - <city/><city> ]]> -->{CITIES}"
    ),
    "cdata": in_country(
        f"{CITIES}<![CDATA[ <city> --> <city ]]><?note <city> <city ?>{CITIES}"
    ),
    "inside_a_city": in_country(
        f"<city><!-- <city><city> --><city/><c/><geo><lat>3</lat></geo></city>{CITIES}"
    ),
    "quoted_bracket": f"""<CountryList><country sc="a/>" lc='"'\n>{CITIES}</country ><country/></CountryList>""",
    "wrapped": f"<CountryList><country><region>{CITIES}</region>{CITIES}</country></CountryList>",
    "dtd": '<!DOCTYPE CountryList [<!ENTITY e "]>"><!ATTLIST city post CDATA "0">]>'
    + in_country(CITY.format("&e;") * 5),
    "dtd_with_cities": f'<!DOCTYPE CountryList [<!ENTITY two "<city/><city/>">]>{in_country(CITIES + "&two;")}',
    "late_ampersand": in_country(CITIES + CITY.format("&")),
    "late_crossing": in_country(f"{CITIES}<a><b></a></b>{CITIES}"),
    "late_second_root": in_country(CITIES) + SIMPLE_XML,
    "open_comment": in_country(f"{CITIES}<!-- {CITIES}"),
    "closed_twice": in_country(f"{CITIES}</country></CountryList></x>{CITIES}"),
}


def collect_parse_results(files_df) -> tuple[list, list, dict]:
    """Return the parsed cities, the parsed countries, and the text of rejected files keyed by file name and error."""
    parsed_df = materialize(xml_import.parse_files(files_df))
    rejected_texts = defaultdict(str)
    for file_name, error, text in sorted(
        collect_rows(parsed_df.filter("problem IS NOT NULL").drop("countries"))
    ):
        rejected_texts[file_name.partition(CHUNK_MARKER)[0], error] += text
    return (
        *(
            sorted(collect_rows(extract(parsed_df)), key=repr)
            for extract in (xml_import.cities, xml_import.countries)
        ),
        rejected_texts,
    )


@pytest.mark.parametrize("elements_per_piece", [1, 3])
def test_chunked_parsing_matches_whole_file_parsing(
    spark, tmp_path, elements_per_piece
):
    files_df = Sources.parquet(
        spark, write_sources(tmp_path, geo_xml=list(TRICKY_FILES.items()))
    ).geo_xml
    chunks_df = split_large_files(files_df, elements_per_piece)
    assert chunks_df.filter(F.col("file_name").startswith("comment#")).count() > 3
    assert collect_parse_results(chunks_df) == collect_parse_results(files_df)


def test_large_file_is_read_in_small_chunks_across_partitions(
    spark, configure, tmp_path
):
    cities_per_country = (
        "".join(map(CITY.format, range(1_500 if n == 7 else n))) for n in range(40)
    )
    countries = "".join(
        f"<country sc='{code}'>{cities}</country>\n"
        for code, cities in enumerate(cities_per_country)
    )
    large_xml = f"\ufeff<?xml version='1.0'?><CountryList>{countries}</CountryList>"
    for name, text in {
        "large": large_xml,
        "cut_off": large_xml[1:50_000],
        "small": SIMPLE_XML,
    }.items():
        (tmp_path / f"{name}.xml").write_text(text, "utf-8")
    configure("spark.sql.files.maxPartitionBytes", "20000")

    chunks_df = materialize(
        read_xml_files(spark, str(tmp_path), max_bytes=1_000, elements_per_piece=50)
    )
    assert chunks_df.agg(F.max(F.length("file_text"))).first()[0] < len(large_xml) / 30
    actual = collect_parse_results(chunks_df)
    assert actual == collect_parse_results(read_whole_files(spark, str(tmp_path))) and [
        *map(len, actual)
    ] == [2_274, 41, 1]


def test_already_landed_file_is_skipped_when_chunked_differently(spark, tmp_path):
    for num_chunks, expected_count in ((2, 2), (3, 0)):
        chunks_df = create_small_df(
            spark,
            [(f"a.xml{CHUNK_MARKER}{n}", SIMPLE_XML) for n in range(num_chunks)],
            SCHEMAS["geo_xml"],
        )
        assert land_files(chunks_df, str(tmp_path), "geo_xml").count() == expected_count


@pytest.mark.parametrize("tables", ["large_sample_dir", "empty_dir"])
def test_chunked_city_load_matches_python_parser(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    assert_rows(
        geography.xml_city_load_in_pieces(spark, source_dir),
        read_typed_cities(source_dir),
    )
