"""DuckDB reference queries that compute the document jobs' expected results from the source tables."""

from __future__ import annotations

from trovemart.documents.stages import FIELDS
from trovemart.plans.reports_sql import CITIES_WITH_COORDINATES, great_circle_km
from trovemart.plans.warehouse_sql import LINKED_STAGES

_QUOTED = '(?:"(?:[^"]|"")*"?)?'
_FIELD = rf"{_QUOTED}[^,\n]*"


def csv_values(record: str) -> str:
    """Return a SQL expression that parses a CSV record into a list of values."""
    quoted_pattern = """'(?s)^"((?:[^"]|"")*)"?(.*)'"""
    return f"""list_transform(regexp_extract_all(',' || {record}, ',({_QUOTED}[^,]*)', 1), lambda f:
        if(f[1] = '"', replace(regexp_extract(f, {quoted_pattern}, 1), '""', '"') || regexp_extract(f, {quoted_pattern}, 2), f))"""


def _parse_double(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"if(regexp_full_match(trim({text}, ' '), '{pattern}'), TRY_CAST(trim({text}, ' ') AS DOUBLE), NULL)"


_COLUMNS = ", ".join(FIELDS)
_HEX_ID = "'^0x([0-9a-fA-F]{32})$'"

# Document ID values are arbitrary, so the query omits them.
STAGE_DOCUMENTS = rf"""
    SELECT file_name, {", ".join(f"fields[list_position(header, '{name}')] AS {name}" for name in FIELDS)}
    FROM (SELECT file_name, header, {csv_values("record")} AS fields
          FROM (SELECT file_name, {csv_values("records[1]")} AS header, unnest(records[2:]) AS record
                FROM (SELECT file_name, list_filter(
                          list_transform(regexp_extract_all(file_text, '({_FIELD}(?:,{_FIELD})*)\n?', 1),
                                         lambda r: regexp_replace(r, '\r$', '')),
                          lambda r: r <> '') AS records
                      FROM stage_csv)))"""

_DOCUMENTS_WITH_COORDINATES = f"""(
    FROM (SELECT *, {_parse_double("latitude")} AS lat, {_parse_double("longitude")} AS lon FROM ({STAGE_DOCUMENTS}))
    WHERE abs(lat) <= 90 AND abs(lon) <= 180)"""

VALID_COORDINATES = f"SELECT lon, lat FROM {_DOCUMENTS_WITH_COORDINATES}"

DOCUMENTS_OF_CITY = f"""
    SELECT {_COLUMNS} FROM ({STAGE_DOCUMENTS}) WHERE country_code = 'XA' AND city_name = 'Velmorath'"""

DOCUMENTS_IN_BOX = f"""
    SELECT {_COLUMNS} FROM {_DOCUMENTS_WITH_COORDINATES} WHERE lon BETWEEN 9.95 AND 10.05 AND lat BETWEEN 47.28 AND 47.35"""

DOCUMENTS_NEARBY = f"""
    SELECT {", ".join(f"d.{name}" for name in FIELDS)}, {great_circle_km("centre", "place")} AS distance_km
    FROM (SELECT *, {{latitude: lat, longitude: lon}} AS place, {{latitude: 47.3e0, longitude: 10e0}} AS centre
          FROM {_DOCUMENTS_WITH_COORDINATES}) d
    WHERE distance_km <= 5"""

DOCUMENTS_OF_TOP_TREASURES = f"""
    SELECT {_COLUMNS} FROM ({STAGE_DOCUMENTS})
    WHERE treasure_id IN (
        SELECT '0x' || hex(l.treasure_id) FROM treasure_log l WHERE log_type = 2 AND l.treasure_id IS NOT NULL
        GROUP BY l.treasure_id ORDER BY count(DISTINCT id) DESC, l.treasure_id LIMIT 10)"""

CONFLICTING_DOCUMENTS = f"""
    WITH claims AS (
        SELECT * REPLACE (nullif(upper(regexp_extract(stage_id, {_HEX_ID}, 1)), '') AS stage_id,
                          nullif(upper(regexp_extract(treasure_id, {_HEX_ID}, 1)), '') AS treasure_id)
        FROM ({STAGE_DOCUMENTS}))
    SELECT file_name, stage_id,
           CASE WHEN stage_id IS NULL OR c.treasure_id IS NULL THEN 'bad_id'
                WHEN s.id IS NULL THEN 'unknown_stage'
                WHEN b.stages_id IS NULL THEN 'other_treasure'
                WHEN concat(c.sequence_number) <> concat(s.sequence_number)
                  OR concat(c.container_size) <> concat(s.container_size)
                  OR concat(c.description) <> concat(s.description) THEN 'other_content' END AS problem
    FROM claims c LEFT JOIN stage s ON hex(s.id) = stage_id
    LEFT JOIN (SELECT DISTINCT * FROM treasure_stages) b ON b.stages_id = s.id AND hex(b.treasure_id) = c.treasure_id
    WHERE problem IS NOT NULL"""

NEAREST_CITIES = f"""
    WITH stages AS (SELECT DISTINCT stage_id, latitude, longitude, lat, lon FROM {_DOCUMENTS_WITH_COORDINATES}),
    nearest AS (
        SELECT p.latitude AS lat, p.longitude AS lon, hex(c.city_id) AS city_id,
               {great_circle_km("p", "c")} AS distance_km
        FROM (SELECT DISTINCT lat AS latitude, lon AS longitude FROM stages) p
        JOIN {CITIES_WITH_COORDINATES} c ON c.latitude BETWEEN p.latitude - 0.1 AND p.latitude + 0.1
        WHERE distance_km <= 10
        QUALIFY row_number() OVER (PARTITION BY p.latitude, p.longitude ORDER BY distance_km, c.city_id) = 1)
    SELECT stage_id, latitude, longitude, city_id, distance_km FROM stages LEFT JOIN nearest USING (lat, lon)"""

HOTSPOTS = f"""
    WITH RECURSIVE dense AS (
        SELECT floor(64 * if(lon = 180, -180, lon))::INT AS x, floor(64 * lat)::INT AS y,
               count(DISTINCT stage_id) AS stages
        FROM {_DOCUMENTS_WITH_COORDINATES} GROUP BY 1, 2 HAVING stages >= 5),
    reached AS (
        SELECT x, y, x AS to_x, y AS to_y, stages AS to_stages FROM dense
        UNION
        SELECT r.x, r.y, d.x, d.y, d.stages
        FROM reached r JOIN dense d ON abs(d.y - r.to_y) <= 1 AND abs(d.x - r.to_x) IN (0, 1, 360 * 64 - 1))
    SELECT x, y, stages, min([to_x, to_y])[1] AS hotspot_x, min([to_x, to_y])[2] AS hotspot_y,
           count(*) AS hotspot_cells, sum(to_stages)::BIGINT AS hotspot_stages
    FROM dense JOIN reached USING (x, y) GROUP BY x, y, stages"""

TREASURE_DOCUMENT_SUMMARIES = f"""
    SELECT hex(t.id) AS treasure_id, c.city_name, c.country_code, count(s.id)::INT AS stage_count,
           coalesce(string_agg(hex(s.id), ',' ORDER BY s.sequence_number NULLS LAST, s.id), '') AS stage_ids,
           coalesce(sum(length(s.description)), 0)::BIGINT AS description_chars
    FROM treasure t LEFT JOIN city c ON c.city_id = t.city_city_id
    LEFT JOIN {LINKED_STAGES} s ON s.treasure_id = t.id
    GROUP BY t.id, c.city_name, c.country_code"""
