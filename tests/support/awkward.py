"""Generate a small edge-case dataset: nulls, ties, duplicates, orphaned foreign keys, hot keys and boundary values.

All names and text values are synthetic, and the malformed ones are intentional.
"""

from __future__ import annotations

import base64
from datetime import UTC, date, datetime, timedelta
from random import Random
from xml.sax.saxutils import quoteattr

from tests.support.tables import hex_id, binary_id

NAN = float("nan")
COUNTRIES = [
    ("XA", "XAA", "Alpha"),
    ("XB", None, "Bé'ta, & Co"),
    ("XC", "XCC", None),
    ("XD", "XDD", "Unknown"),
]
CITY_NAMES = [
    "Velmorath",
    "VELMORATH ",
    "Dun, Upper",
    "L'<Isle>",
    "Élan",
    "élan",
    'The "Two"\r\nLines',
    "",
    None,
]
COORDINATES = [
    *((47.3 + 0.06 * step, 10.0) for step in range(4)),
    (-16.5, 179.99),
    (-16.5, -179.98),
    (89.99, 0.0),
    (89.98, 170.0),
    (0.0, 0.0),
    (95.0, 10.0),
    (None, 10.0),
]
USER_NAMES = [
    ("Ilvane", "Torquessith"),
    ("ilvane", "Torquessith "),
    ("Ann", None),
    (None, None),
    (' "Bo"', "K,\nL\\"),
]
# Month and year boundaries, a leap day, and an hour skipped by daylight saving time in New York.
BASE_TIMESTAMPS = [
    datetime(2020, 2, 29, 23),
    datetime(2020, 12, 31, 21),
    datetime(2021, 1, 1),
    datetime(2021, 3, 14, 2),
    datetime(2021, 7, 1),
    datetime(2021, 11, 30, 22),
    datetime(2021, 12, 5, 12),
]
OFFSETS = [
    timedelta(milliseconds=ms)
    for ms in (0, 0, 1, 2, 900, 3_600_000, 10_800_000, 10_800_001, 90_000_000)
]
CITIES = range(110, 150)
USERS = range(112, 142)
TREASURES = range(105, 150)
STAGES = range(80, 190)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    rng = Random(seed)
    country_codes = ["XA", "XA", "XA", "XB", "XC", "XD", "ZZ", None]
    cities = [
        (
            binary_id(n),
            rng.choice(CITY_NAMES),
            *rng.choice(COORDINATES),
            rng.choice(["00120", "", None]),
            rng.choice(country_codes),
        )
        for n in CITIES
    ]
    cities[0] = (binary_id(CITIES[0]), "Velmorath", *COORDINATES[0], "00120", "XA")
    users = [
        (binary_id(n), *rng.choice(USER_NAMES), _random_foreign_key(rng, CITIES))
        for n in USERS
    ]
    users[0] = (binary_id(USERS[0]), *USER_NAMES[0], binary_id(CITIES[0]))
    return {
        "country": COUNTRIES,
        "city": cities,
        "user_table": users,
        "user_move": _generate_moves(rng),
        "treasure": [
            (
                binary_id(n),
                _random_rating(rng, 4),
                _random_rating(rng, 4),
                _random_foreign_key(rng, CITIES),
                _random_foreign_key(rng, USERS),
            )
            for n in TREASURES
        ],
        "stage": _generate_stages(rng),
        "treasure_stages": [
            (binary_id(rng.randrange(104, 150)), binary_id(rng.randrange(78, 190)))
            for _ in range(130)
        ]
        * 2,
        "treasure_log": _generate_logs(rng),
        "rain_response": _generate_responses(rng),
        "geo_xml": _generate_xml_files(rng, cities),
        "graph_csv": _generate_graph_lines(rng),
        "stage_csv": _generate_stage_files(rng),
    }


def _inject_rare_value(rng: Random, default, *rare_values):
    return rng.choice(rare_values) if rng.random() < 0.07 else default


def _skewed_choice(rng: Random, id_range: range) -> int:
    return id_range[0] if rng.random() < 1 / 3 else min(rng.choices(id_range, k=2))


def _random_foreign_key(rng: Random, id_range: range) -> bytes | None:
    return _inject_rare_value(
        rng, binary_id(_skewed_choice(rng, id_range)), None, binary_id(999)
    )


def _random_rating(rng: Random, max_rating: int) -> int | None:
    return _inject_rare_value(
        rng, rng.randint(0, max_rating), None, -1, max_rating + 1, 2**31 - 1
    )


def _random_timestamp(rng: Random) -> datetime:
    return rng.choice(BASE_TIMESTAMPS) + rng.choice(OFFSETS) + rng.choice(OFFSETS)


def _generate_moves(rng: Random) -> list[tuple]:
    moves = [
        (
            n,
            _random_foreign_key(rng, USERS) or binary_id(998),
            _random_foreign_key(rng, CITIES),
            _inject_rare_value(rng, _random_timestamp(rng), *outliers),
        )
        for n, outliers in enumerate(
            [(datetime(1899, 5, 1), datetime(1900, 1, 1), datetime(2023, 1, 1))] * 220
        )
    ]
    return moves + moves[:20]


def _generate_stages(rng: Random) -> list[tuple]:
    descriptions = [
        "",
        "  ",
        "tab\t",
        "😀 two\nlines  ",
        'q"\\',
        *("x" * length + " " for length in (19, 20, 40, 41)),
    ]
    sequence_numbers = (
        _inject_rare_value(rng, rng.randint(0, 2), None, -3, 2**31 - 1) for _ in STAGES
    )
    return [
        (
            binary_id(n),
            sequence_number,
            _random_rating(rng, 3),
            _random_rating(rng, 2),
            _inject_rare_value(rng, rng.choice(descriptions), None),
        )
        for n, sequence_number in zip(STAGES, sequence_numbers)
    ]


def _generate_logs(rng: Random) -> list[tuple]:
    logs = []
    for log_id in range(700):
        log_time = _random_timestamp(rng)
        if log_id % 50 == 49:
            log_time = rng.choice(
                [
                    datetime(1960, 1, 1),
                    datetime(1969, 12, 31, 23, 59, 59, 500),
                    datetime(2040, 1, 2),
                ]
            )
        start_time = max(
            log_time - timedelta(seconds=rng.choice([-5, 0, 0.2, 61.7, 4000])),
            datetime(1969, 12, 31, 1, 1, 1, 1),
        )
        arrival_delay = timedelta(
            hours=rng.choice([0, 0, 0, 24, 24.01, 48, 48.01, 9000, 17000])
        )
        log_type = _inject_rare_value(rng, rng.choice([0, 1, 2, 2, 2]), None, 7)
        timestamps = _inject_rare_value(
            rng, start_time, None, datetime(2000, 1, 1)
        ), _inject_rare_value(rng, log_time, None)
        logs.append(
            (
                binary_id(log_id),
                _random_foreign_key(rng, USERS),
                _random_foreign_key(rng, TREASURES),
                log_type,
                *timestamps,
                log_time + arrival_delay,
            )
        )
    logs += (
        logs[:40] + [next(log for log in logs if log[3] == 2 and None not in log)] * 350
    )
    rng.shuffle(logs)
    return logs


def _generate_responses(rng: Random) -> list[tuple]:
    responses = []
    for response_id in range(160):
        start = int(
            rng.choice(BASE_TIMESTAMPS).replace(tzinfo=UTC).timestamp()
        ) + rng.choice([-86_400, -3_600, 0, 0, 900])
        interval = _inject_rare_value(
            rng, rng.choice([3_600, 3_600, 900, 10_800, 200_000]), None, 0, -60
        )
        values = rng.choices(
            [0, 0, 0.094, 0.096, 0.1, 0.125, 2.5, -0.125, 999.996, 9999, NAN, None],
            k=40,
        )
        end = _inject_rare_value(
            rng,
            start + (interval or 1) * rng.choice([0, 7, 40, 60]) + rng.choice([0, 1]),
            None,
        )
        series = (
            _inject_rare_value(rng, start, None),
            end,
            interval,
            _inject_rare_value(rng, values, None, []),
        )
        responses.append((response_id, *rng.choice(COORDINATES[:-1]), *series))
    rng.shuffle(responses)
    return responses


def _generate_xml_files(rng: Random, cities: list[tuple]) -> list[tuple]:
    def format_attributes(**attributes: str | None) -> str:
        return "".join(
            f" {name}={quoteattr(value)}"
            for name, value in attributes.items()
            if value is not None
        )

    files = []
    for file_index in range(14):
        code, code3, country_name = rng.choice(COUNTRIES)
        cities_xml = ""
        for city_id, city_name, latitude, longitude, postal_code, _ in rng.sample(
            cities, 3
        ):
            encoded_id = base64.b64encode(
                _inject_rare_value(rng, city_id, binary_id(file_index), b"short")
            ).decode()
            geo_xml = f"<geo><lat>{latitude}</lat><long> {_inject_rare_value(rng, longitude, 1.5):e} </long></geo>"
            cities_xml += f"<city{format_attributes(ci_name=city_name, city_id=encoded_id, post=postal_code)}>{geo_xml}</city>"
        country_xml = f"<country{format_attributes(co_name=country_name, sc=code, lc=code3)}>{cities_xml}</country>"
        files.append((f"{file_index}.xml", f"<CountryList>{country_xml}</CountryList>"))
    return [*files, ("again.xml", files[0][1]), ("cut.xml", files[1][1][:-20])]


def _quoted(rng: Random, text: str | None) -> str:
    text = text or ""
    needs_quotes = any(char in text for char in ',"\r\n') or rng.random() < 0.2
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _generate_graph_lines(rng: Random) -> list[tuple]:
    visits = [
        (_skewed_choice(rng, USERS), _skewed_choice(rng, TREASURES)) for _ in range(500)
    ]
    visits += [
        (200 + step + offset, 200 + step) for step in range(6) for offset in (0, 1)
    ]
    visits += [
        (hunter, treasure)
        for hunter in (220, 221, 222)
        for treasure in range(220, hunter + 5)
    ]
    lines = []
    for hunter, treasure in visits:
        city_name = _inject_rare_value(
            rng, CITY_NAMES[treasure % 6], "", "Velmorath", 'The "Third"'
        )
        hunter_name = _inject_rare_value(
            rng,
            "Ilvane Torquessith" if hunter % 9 == 0 else f"Hunter, {hunter}",
            "",
            "back\\slash",
        )
        ids = [
            f"0x{hex_id(number)}" for number in (hunter, rng.randrange(720), treasure)
        ]
        ids = [_inject_rare_value(rng, text, text.lower()) for text in ids]
        line = ",".join(
            _quoted(rng, text)
            for text in (
                ids[0],
                hunter_name,
                *ids[1:],
                city_name,
                rng.choice(COUNTRIES)[2],
            )
        )
        lines.append(
            _inject_rare_value(
                rng,
                line,
                "",
                line[:60],
                f"{line},",
                ",,,,,",
                f'"{line}',
                'a"b,"c"d,e,f,g,"open, end',
            )
        )
    return [
        (n, rng.choice([date(2021, 11, 1), date(2021, 12, 1)]), line)
        for n, line in enumerate(lines)
    ]


def _generate_stage_files(rng: Random) -> list[tuple]:
    def generate_coordinate(degrees: float | None) -> str:
        formatted = rng.choice(["{:.3f}", " {:.4e} "]).format(
            (degrees or 0) + rng.choice([-0.02, -0.01, 0, 0.01])
        )
        return _inject_rare_value(
            rng,
            formatted,
            "",
            "NULL",
            "999",
            "47,3",
            "NaN",
            "1d",
            "180",
            "9.95",
            "47.35",
        )

    files = [
        ("empty.csv", ""),
        ("header.csv", "stage_id\r\n"),
        ("open.csv", 'stage_id,description\na,"b\nc,d'),
    ]
    for file_index in range(5):
        records = []
        for _ in range(600 if file_index == 0 else 60):
            latitude, longitude = rng.choice(COORDINATES)
            records.append(
                {
                    "treasure_id": f"0x{hex_id(rng.choice(TREASURES))}",
                    "stage_id": f"0x{hex_id(rng.choice(STAGES))}",
                    "sequence_number": str(rng.randint(0, 2)),
                    "container_size": str(rng.randint(0, 3)),
                    "description": rng.choice(
                        ["", "plain", 'a "b", c', "two\r\nlines\n", "back\\", " 😀 "]
                    ),
                    "city_name": rng.choice(CITY_NAMES),
                    "country_code": rng.choice(["XA", "xa"]),
                    "latitude": generate_coordinate(latitude),
                    "longitude": generate_coordinate(longitude),
                }
            )
        header = rng.sample(list(records[0]), 8 if file_index == 4 else 9)
        lines = [",".join(_quoted(rng, name) for name in header)]
        for record in records:
            fields = [_quoted(rng, record[name]) for name in header]
            lines.append(
                ",".join(
                    _inject_rare_value(
                        rng, fields, [], fields[:4], [*fields, "surplus"]
                    )
                )
            )
        files.append(
            (
                f"{file_index}.csv",
                rng.choice(["\n", "\r\n"]).join([*lines, *lines[-3:]]),
            )
        )
    return files
