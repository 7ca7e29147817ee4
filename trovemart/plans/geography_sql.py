"""DuckDB reference queries for the geography jobs. DuckDB cannot parse XML, so the XML jobs are not covered."""

from __future__ import annotations

import string

from trovemart.plans.reports_sql import CITIES_WITH_COORDINATES, great_circle_km

DUPLICATE_CITY_GROUPS = f"""
    WITH RECURSIVE towns AS (
        SELECT *, translate(trim(city_name, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS name
        FROM {CITIES_WITH_COORDINATES}),
    matches AS (
        SELECT a.city_id AS a, b.city_id AS b FROM towns a JOIN towns b USING (country_code, name)
        WHERE {great_circle_km("a", "b")} <= 10),
    reached AS (
        SELECT city_id, city_id AS other FROM city
        UNION SELECT city_id, b FROM reached JOIN matches ON a = other)
    SELECT hex(city_id) AS city_id, hex(min(other)) AS group_id, count(*) AS group_size
    FROM reached GROUP BY city_id"""
