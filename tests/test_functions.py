"""Boundary and edge case tests for column expressions."""

from __future__ import annotations

import csv
import io
import math
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from trovemart.functions import calendar, classes, csv_text, geo, text
from trovemart.operators.frames import create_small_df


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on values of one type. Tuples supply multiple arguments."""

    def evaluate(function, data_type: str, values) -> list:
        rows = [value if isinstance(value, tuple) else (value,) for value in values]
        df = create_small_df(
            spark,
            rows,
            ", ".join(f"c{index} {data_type}" for index in range(len(rows[0]))),
        )
        return [
            row[0] for row in df.select(function(*map(F.col, df.columns))).collect()
        ]

    return evaluate


CASES = [
    (
        classes.experience_level,
        "int",
        {0: "Starter", 1: "Amateur", 3: "Amateur", 4: "Professional"},
    ),
    (classes.experience_level, "int", {10: "Professional", 11: "Pirate", None: None}),
    (
        classes.description_bucket,
        "int",
        {19: "Short", 20: "Medium", 40: "Medium", 41: "Long"},
    ),
    (
        classes.rain_amount,
        "float",
        {0.0: 0, 0.125: Decimal("0.13"), -0.125: Decimal("-0.13"), 999.996: None},
    ),
    (classes.rain_amount, "float", {math.nan: None, math.inf: None, None: None}),
    (
        calendar.season,
        "int",
        dict(zip(range(1, 13), (1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1))),
    ),
    (calendar.date_key, "date", {date(2020, 2, 29): 20200229}),
    (text.text_length, "string", {"ab  ": 2, "ab\t": 3, " 😀": 2, "": 0, None: None}),
    (text.clean_name, "string", {"L'<x>": "L'x"}),
    (text.escape_quotes, "string", {"L'x''": "L''x''''"}),
    (text.without_byte_order_mark, "string", {"\ufeffa\ufeff": "a\ufeff", "a": "a"}),
    (text.parse_number, "string", {"4.73e+001": 47.3, "-.5": -0.5, "+5.": 5.0}),
    (
        text.parse_number,
        "string",
        dict.fromkeys(
            ["", ".", "1,5", "NaN", "Infinity", "1e999", "1d", "0x1p3", "1\n"]
        ),
    ),
    (
        text.id_from_base64,
        "string",
        {"AAECAwQFBgcICQoLDA0ODw==": bytes(range(16)), "AAECAwQFBgcICQoLDA0ODw": None},
    ),
    (
        text.id_from_hex,
        "string",
        {
            "0x" + "aB" * 16: b"\xab" * 16,
            "0X" + "ab" * 16: None,
            "0x" + "ab" * 15: None,
        },
    ),
    (text.id_to_hex, "binary", {b"\x00\xff": "0x00FF"}),
]


@pytest.mark.parametrize(
    ("function", "kind", "expected"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_known_values(apply, function, kind, expected):
    assert apply(function, kind, expected) == list(expected.values())


def test_rain_is_rounded_before_classification(apply):
    labels = apply(
        lambda value: classes.weather_label(classes.rain_amount(value)),
        "float",
        [0.094, 0.096, math.nan],
    )
    assert labels == ["No rain", "Rain", "Unknown"]


def test_calendar_uses_iso_week_and_calendar_year(apply):
    parts = apply(
        lambda day: F.array(*calendar.calendar_parts(day).values()),
        "date",
        [date(2021, 1, 3)],
    )
    labels = apply(
        lambda day: F.array(*calendar.calendar_labels(day).values()),
        "date",
        [date(2024, 12, 30)],
    )
    assert parts == [[3, 1, 2021, 6, 53, 1]]
    assert labels == [["2024", "Winter", "December", "Monday"]]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamps_are_independent_of_session_time_zone(apply, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    dst_gap_time = datetime(2021, 3, 14, 2, 30)
    durations = {
        (
            datetime(2021, 1, 1, 10, 0, 0, 900_000),
            datetime(2021, 1, 1, 10, 0, 1, 100_000),
        ): 1,
        (
            datetime(1969, 12, 31, 23, 59, 59, 500_000),
            datetime(1970, 1, 1, 0, 0, 0, 200_000),
        ): 1,
        (datetime(2021, 3, 14, 4), dst_gap_time): -5_400,
    }
    assert apply(calendar.seconds_between, "timestamp_ntz", durations) == list(
        durations.values()
    )
    assert apply(calendar.hour_floor, "timestamp_ntz", [dst_gap_time]) == [
        datetime(2021, 3, 14, 2)
    ]
    assert apply(calendar.from_epoch_seconds, "bigint", [1_615_689_000]) == [
        dst_gap_time
    ]


def test_great_circle_distance_across_antimeridian_and_poles(apply):
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (89.0, 0.0, 89.0, 180.0),
        (10.0, 20.0, -10.0, -160.0),
    ]
    assert apply(geo.great_circle_km, "double", pairs) == pytest.approx(
        [km_per_degree, 2 * km_per_degree, 180 * km_per_degree]
    )


def test_csv_parsing_matches_python_reader_on_all_short_inputs(apply):
    texts = [
        "".join(tokens)
        for length in range(7)
        for tokens in product(["a", ",", '"', "\n", "\r\n"], repeat=length)
    ]

    def parse(file_text):
        records = csv_text.split_csv_records(file_text)
        return F.transform(
            records,
            lambda record: F.transform(
                csv_text.split_csv_fields(record), csv_text.csv_value
            ),
        )

    for file_text, records in zip(texts, apply(parse, "string", texts)):
        assert records == [
            record
            for record in csv.reader(io.StringIO(file_text, newline=""))
            if record
        ], file_text


def test_long_quoted_field_is_not_truncated(apply):
    value = 'a "b", \\c\n' * 50_000
    record = 'x,"' + value.replace('"', '""') + '"'

    def parse(file_text):
        return csv_text.csv_value(
            csv_text.split_csv_fields(csv_text.split_csv_records(file_text)[0])[1]
        )

    assert apply(parse, "string", [record]) == [value]
