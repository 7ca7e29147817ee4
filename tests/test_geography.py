"""Tests for the XML import and its downstream jobs, using ElementTree as the reference parser."""

from __future__ import annotations

import base64
import math
import re
from collections import Counter, defaultdict
from pathlib import Path
from xml.etree import ElementTree

import pytest

from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import binary_id, read_rows, write_sources
from trovemart.geography import reconcile, xml_export, xml_import
from trovemart.plans import geography
from trovemart.sources.store import Store


def in_country(cities: str) -> str:
    return f'<CountryList><country co_name="A" sc="XA" lc="XAA">{cities}</country></CountryList>'


def wrap_in_geo(content: str) -> str:
    return in_country(f'<city ci_name="B"><geo>{content}</geo></city>')


SIMPLE_XML = wrap_in_geo("<lat>1</lat><long>2</long>")
# Synthetic test files, many of them intentionally malformed.
EDGE_CASE_FILES = {
    "declared": f'\ufeff<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\r\n{SIMPLE_XML}\r\n',
    "padded": f"<!-- <CountryList> --><?style x?>\n{SIMPLE_XML}<!-- </CountryList> --><?done?> ",
    "doctype": f'<?xml version="1.0"?><!DOCTYPE CountryList [<!ELEMENT CountryList ANY>]>{SIMPLE_XML}',
    "no_countries": "<CountryList/>",
    "root_attributes": SIMPLE_XML.replace("<CountryList>", '<CountryList note="a>b" >'),
    "bare": "<CountryList><country/><country></country><country><city/><city></city></country></CountryList>",
    "blank_attributes": '<CountryList><country co_name="" sc=" "><city ci_name="" post=" "/></country></CountryList>',
    "null_words": in_country(
        '<city ci_name="null" post="NULL"><geo><lat>null</lat><long>NaN</long></geo></city>'
    ),
    "entities": in_country(
        "<city ci_name=' &lt;L&apos;&#xE9;&gt; &amp; &#128512;&#10;' city_id=\"a'\"/>"
    ),
    "line_breaks": in_country(
        '<city ci_name="a\r\nb\tc"><geo><lat>\r\n 1.5\t</lat><long> \n</long></geo></city>'
    ),
    "quoted_id": in_country(
        '<city city_id="&quot;AAECAwQFBgcICQoLDA0ODw==&quot;"/><city city_id=" AAECAwQFBgc="/>'
    ),
    "empty_coordinates": wrap_in_geo("<lat/><long></long>"),
    "first_is_empty": wrap_in_geo("<lat/><lat>5</lat><long>6</long><long>7</long>"),
    "two_geos": in_country(
        "<city><geo/><geo><long>1</long></geo><geo><lat>2</lat><long>3</long></geo></city>"
    ),
    "split_text": wrap_in_geo(
        "<lat>1<!-- x -->2<![CDATA[.5]]></lat><long>&#49;e1</long>"
    ),
    "coordinate_attributes": wrap_in_geo('<lat unit="deg">1</lat><long unit="deg"/>'),
    "loose_text": in_country("b<city>c<geo>d<lat>1</lat>e</geo></city>f<city>g</city>"),
    "only_text": "<CountryList><country>a</country><country><city><geo>b</geo></city></country></CountryList>",
    "strangers": in_country(
        "<region><city ci_name='deep'/></region><city><city ci_name='inner'/><lat>9</lat></city>"
    ),
    "nested_roots": f"<CountryList><group>{SIMPLE_XML}</group>{SIMPLE_XML}<country sc='XB'><country/></country></CountryList>",
    "underscores": "<CountryList><country><_sc>XB</_sc><city><_post>1</_post></city></country></CountryList>",
    "other_root": SIMPLE_XML.replace("CountryList", "Countries"),
    "empty": "",
    "text": "no markup",
    "cut": SIMPLE_XML[:-3],
    "unclosed": SIMPLE_XML.removesuffix("</CountryList>"),
    "two_roots": SIMPLE_XML + SIMPLE_XML,
    "trailing_text": f"{SIMPLE_XML}x",
    "trailing_element": f"{SIMPLE_XML}<x/>",
    "late_declaration": f' <?xml version="1.0"?>{SIMPLE_XML}',
    "bad_declaration": f"<?xml nonsense?>{SIMPLE_XML}",
    "bare_ampersand": in_country('<city ci_name="a & b"/>'),
    "unknown_entity": wrap_in_geo("<lat>&nbsp;</lat>"),
    "bare_bracket": in_country('<city ci_name="<b>"/>'),
    "repeated_attribute": in_country('<city post="1" post="2"/>'),
    "control_character": in_country('<city ci_name="\x01"/>'),
    "crossed_tags": wrap_in_geo("<lat><long></lat></long>"),
    "broken_stranger": in_country("<note><a></b></note>"),
}


def well_formed(text: str) -> ElementTree.Element | None:
    try:
        return ElementTree.fromstring(text)
    except ElementTree.ParseError:
        return None


def read_country_elements(source_dir: str) -> list[tuple]:
    roots = [
        (name, well_formed(text)) for name, text in read_rows(source_dir, "geo_xml")
    ]
    valid_roots = [
        (name, root)
        for name, root in roots
        if root is not None and root.tag == "CountryList"
    ]
    return [
        (name, country)
        for name, root in valid_roots
        for country in root.findall("country")
    ]


def read_raw_cities(source_dir: str) -> list[tuple]:
    def remove_chars(text, characters):
        return text and re.sub(f"[{characters}]", "", text)

    def get_text(element):
        return None if element is None else "".join(element.itertext())

    return [
        (
            name,
            remove_chars(city.get("city_id"), '"'),
            remove_chars(city.get("ci_name"), "<>"),
        )
        + (
            get_text(city.find("geo/lat")),
            get_text(city.find("geo/long")),
            city.get("post"),
            country.get("sc"),
        )
        for name, country in read_country_elements(source_dir)
        for city in country.findall("city")
    ]


def read_typed_cities(source_dir: str) -> list[tuple]:
    def parse_number(text):
        is_number = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", (text or "").strip()
        )
        return float(text) if is_number and math.isfinite(float(text)) else None

    def decode_city_id(text):
        return (
            base64.b64decode(text).hex().upper()
            if re.fullmatch(r"[A-Za-z0-9+/]{22}==", text or "")
            else None
        )

    return [
        (
            file_name,
            decode_city_id(raw_id),
            name,
            parse_number(latitude),
            parse_number(longitude),
            *rest,
        )
        for file_name, raw_id, name, latitude, longitude, *rest in read_raw_cities(
            source_dir
        )
    ]


def read_stored_cities(source_dir: str) -> dict[str, tuple]:
    return {
        city_id.hex().upper(): tuple(values)
        for city_id, *values in read_rows(source_dir, "city")
    }


def escape_sql_string(text: str | None) -> str:
    return (text or "").replace("'", "''")


@pytest.fixture(scope="module")
def odd_xml_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("xml"), geo_xml=list(EDGE_CASE_FILES.items())
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "odd_xml_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_cities_are_flattened(spark, source_dir):
    assert_rows(
        geography.xml_city_load(spark, source_dir), read_typed_cities(source_dir)
    )


def test_country_insert_statements(spark, source_dir):
    template = "INSERT INTO country2 (code, code3, name) VALUES ('{}', '{}', '{}');"
    expected = [
        (
            name,
            template.format(
                *(
                    escape_sql_string(country.get(attribute))
                    for attribute in ("sc", "lc", "co_name")
                )
            ),
        )
        for name, country in read_country_elements(source_dir)
    ]
    assert_rows(geography.xml_country_inserts(spark, source_dir), expected)


def test_city_insert_statements(spark, source_dir):
    expected = []
    for (
        file_name,
        city_id,
        name,
        latitude,
        longitude,
        postal_code,
        country_code,
    ) in read_raw_cities(source_dir):
        id_expr = f"""(CAST('' AS XML).value('xs:base64Binary("{escape_sql_string(city_id)}")', 'VARBINARY(MAX)'))"""
        position = ",".join(
            text if (text or "").strip() else "NULL" for text in (latitude, longitude)
        )
        values = f"{id_expr}, N'{escape_sql_string(name)}',{position}, '{escape_sql_string(postal_code)}', '{escape_sql_string(country_code)}'"
        expected.append((file_name, f"INSERT INTO city2 VALUES ({values});"))
    assert_rows(geography.xml_city_inserts(spark, source_dir), expected)


def test_countries_are_reconciled(spark, source_dir):
    imported = Counter(
        tuple(map(country.get, ("sc", "lc", "co_name")))
        for _, country in read_country_elements(source_dir)
    )
    matched = [
        row
        for row in read_rows(source_dir, "country")
        if None not in row and imported[row]
    ]
    assert_rows(
        geography.reconcile_countries(spark, source_dir),
        [(c[0], c[2], c[2], imported[c]) for c in matched],
    )


def test_cities_are_reconciled(spark, source_dir):
    imported = {
        row[1:6] for row in read_typed_cities(source_dir) if None not in row[1:6]
    }
    expected = [
        (
            city_id,
            values[0],
            *[values[0] if (city_id, *values[:4]) in imported else None] * 2,
        )
        for city_id, values in read_stored_cities(source_dir).items()
    ]
    assert_rows(geography.reconcile_cities(spark, source_dir), expected)


def test_field_level_differences_are_reported(spark, source_dir):
    def cast_value(field, text):
        return float(text) if text and field in ("latitude", "longitude") else text

    stored = read_stored_cities(source_dir)
    expected = Counter(
        (city_id, file_name, field, old, new)
        for file_name, city_id, *values in read_typed_cities(source_dir)
        for field, old, new in zip(
            reconcile.CITY_VALUE_COLUMNS, stored.get(city_id, ()), values
        )
        if old != new
    )
    actual = collect_rows(geography.city_import_differences(spark, source_dir))
    assert (
        Counter(
            (*key, field, cast_value(field, old), cast_value(field, new))
            for *key, field, old, new in actual
        )
        == expected
    )


def test_city_upsert_is_idempotent(spark, source_dir, store):
    incoming = defaultdict(set)
    for _, city_id, *values in read_typed_cities(source_dir):
        incoming[city_id].add(tuple(values))
    stored = read_stored_cities(source_dir)
    expected = {
        city_id: (*values, "conflict" if city_id in incoming else "kept")
        for city_id, values in stored.items()
    }
    for city_id, (values, *conflicts) in incoming.items():
        if city_id and not conflicts:
            action = (
                "inserted"
                if city_id not in stored
                else "unchanged" if stored[city_id] == values else "updated"
            )
            expected[city_id] = (*values, action)

    merged_df = geography.city_upsert_from_xml(spark, source_dir, store.root)
    assert_rows(merged_df, [(city_id, *values) for city_id, values in expected.items()])
    rerun_df = geography.city_upsert_from_xml(spark, source_dir, store.root)
    assert rerun_df.filter("action IN ('inserted', 'updated')").isEmpty()
    assert_rows(rerun_df.drop("action"), collect_rows(merged_df.drop("action")))
    rejected_ids = [
        row[1]
        for row in read_typed_cities(source_dir)
        if not row[1] or len(incoming[row[1]]) > 1
    ]
    reasons_df = Store(spark, store.root).read(reconcile.CITY_REJECTS).select("reason")
    assert_rows(
        reasons_df, [("conflict" if city_id else "bad_id",) for city_id in rejected_ids]
    )


def test_rerun_overwrites_staging_and_quarantine_tables(
    spark, sample_dir, odd_xml_dir, store
):
    for source_dir in (sample_dir, odd_xml_dir):
        geography.xml_city_load(spark, source_dir, store.root)
    store = Store(spark, store.root)
    assert store.read(xml_import.STAGED_COUNTRIES).count() == len(
        read_country_elements(odd_xml_dir)
    )
    invalid_files = [
        (name, text)
        for name, text in EDGE_CASE_FILES.items()
        if well_formed(text) is None or name == "other_root"
    ]
    assert_rows(store.read(xml_import.UNREADABLE_FILES).drop("problem"), invalid_files)


def test_import_applies_dtd_without_external_entities_and_nulls_coordinates_with_markup(
    spark, tmp_path, store
):
    (tmp_path / "outside.txt").write_text("55")
    # Synthetic test files. One references an external file (XXE) and one would expand to gigabytes (billion laughs).
    nested_entities = "".join(
        f'<!ENTITY e{level} "{f"&e{level - 1};" * 10}">' for level in range(1, 11)
    )
    valid_files = {
        "entity": '<!DOCTYPE CountryList [<!ENTITY town "É&#38;#10;">]>'
        + in_country('<city ci_name="&town;"/>'),
        "default": '\ufeff<?xml version="1.0"?><!DOCTYPE CountryList [<!ATTLIST city post CDATA "000">]>'
        + SIMPLE_XML,
        "external": f'<!DOCTYPE CountryList [<!ENTITY x SYSTEM "{tmp_path}/outside.txt">]>'
        + wrap_in_geo("<lat>&x;</lat>"),
        "markup": wrap_in_geo("<lat>1<b>2</b></lat>"),
    }
    invalid_files = {
        "bomb": f'<!DOCTYPE CountryList [<!ENTITY e0 "1">{nested_entities}]>'
        + wrap_in_geo("<lat>&e10;</lat>"),
        "junk": "<!DOCTYPE CountryList [ junk ]>" + SIMPLE_XML,
        "no_version": '<?xml encoding="UTF-8"?>' + SIMPLE_XML,
        "wrong_order": '<?xml version="1.0" standalone="yes" encoding="UTF-8"?>'
        + SIMPLE_XML,
    }
    cities_df = geography.xml_city_load(
        spark,
        write_sources(tmp_path, geo_xml=list((valid_files | invalid_files).items())),
        store.root,
    )
    assert_rows(
        cities_df.select("file_name", "city_name", "latitude", "postal_code"),
        [("entity", "É\n", None, None), ("default", "B", 1.0, "000")]
        + [(name, "B", None, None) for name in ("external", "markup")],
    )
    assert_rows(
        Store(spark, store.root).read(xml_import.UNREADABLE_FILES).select("file_name"),
        zip(invalid_files),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_export_includes_each_city_with_known_country_exactly_once(
    request, spark, tables, store
):
    source_dir = request.getfixturevalue(tables)
    assert_rows(
        geography.geo_xml_export(spark, source_dir, store.root, cities_per_file=50),
        read_exportable_rows(source_dir),
    )


def test_edge_case_values_can_be_exported_and_reimported(spark, tmp_path, store):
    # Synthetic names covering the characters that XML treats specially.
    names = ["", " a\tb\r\nc ", "<&amp;>\"'", "\x00x\x0b\ufffe😀", None]
    latitudes = [0.1 + 0.2, -1e-300, math.inf, math.nan, 47.3121]
    cities = [
        (binary_id(n), name, lat, -0.0, name, "XA")
        for n, (name, lat) in enumerate(zip(names, latitudes))
    ]
    cities += [
        (binary_id(8), "Lost", None, None, None, None),
        (binary_id(9), "Lost", None, None, None, "xa"),
    ]
    source_dir = write_sources(
        tmp_path / "in", city=cities, country=[("XA", None, "A & B"), ("XB", "XBB", "")]
    )
    for _ in range(2):
        assert_rows(
            geography.geo_xml_export(spark, source_dir, store.root),
            read_exportable_rows(source_dir),
        )
    store = Store(spark, store.root)
    assert_rows(store.read(xml_export.UNEXPORTED_CITIES), cities[-2:])
    files = [
        (path.name, path.read_text())
        for path in Path(*store.folders(xml_export.EXPORTED_FILES)).glob("*.txt")
    ]
    assert len(files) == 2 and all(well_formed(text) is not None for _, text in files)
    assert any("<lat>4.731210000000000e+001</lat>" in text for _, text in files)
    assert (
        geography.xml_city_load(
            spark, write_sources(tmp_path / "out", geo_xml=files)
        ).count()
        == 5
    )


def read_exportable_rows(source_dir: str) -> list[tuple]:
    def sanitize(value):
        if isinstance(value, float):
            return value if math.isfinite(value) else None
        return value and re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]", "", value)

    cities_by_country = defaultdict(list)
    for city_id, *values, country_code in read_rows(source_dir, "city"):
        cities_by_country[country_code].append(
            (base64.b64encode(city_id).decode(), *values)
        )
    countries = read_rows(source_dir, "country")
    rows = (
        (*country, *city)
        for country in countries
        for city in cities_by_country[country[0]] or [("", *[None] * 4)]
    )
    return [tuple(map(sanitize, row)) for row in rows]


def test_insert_script_is_utf8_with_one_statement_per_line(spark, sample_dir, store):
    statements = [
        statement
        for _, statement in collect_rows(
            geography.xml_city_inserts(spark, sample_dir, store.root)
        )
    ]
    (output_dir,) = Store(spark, store.root).folders(xml_import.CITY_SCRIPT)
    lines = [
        line
        for path in Path(output_dir).glob("*.txt")
        for line in path.read_text("utf-8").splitlines()
    ]
    assert sorted(lines) == sorted(statements)


def test_duplicate_city_groups_are_transitive_and_exclude_distant_cities(
    spark, tmp_path
):
    chain = [
        (
            binary_id(n),
            " ÉLAN" if n % 2 else "Élan ",
            0.0,
            (179 + 0.089 * n + 180) % 360 - 180,
        )
        for n in range(60)
    ]
    singletons = [
        (binary_id(60), "Élan", 0.091, 179.0),
        (binary_id(61), "élan", 0.0, 179.0),
        (binary_id(62), "Élan", None, None),
    ]
    source_dir = write_sources(
        tmp_path, city=[(*city, None, "XA") for city in chain + singletons]
    )
    groups_df = geography.duplicate_city_groups(spark, source_dir).select("group_size")
    assert_rows(groups_df, [(60,)] * 60 + [(1,)] * 3)
