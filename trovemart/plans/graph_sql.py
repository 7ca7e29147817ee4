"""DuckDB reference queries that compute the graph jobs' expected results from the source tables."""

from __future__ import annotations

from trovemart.plans.documents_sql import csv_values
from trovemart.plans.reports_sql import LOGS_WITH_CITY

_GRAPH = f"""
    WITH RECURSIVE parsed AS (SELECT line_no, export_date, {csv_values("line_text")} AS v FROM graph_csv),
    visits AS (
        SELECT line_no, export_date >= DATE '2021-12-01' AS is_new, v[1] AS hunter, v[2] AS name, v[4] AS cache,
               v[5] AS town, v[6] AS land
        FROM parsed WHERE len(v) = 6),
    hunters AS (SELECT hunter, arg_min(name, line_no) AS name FROM visits GROUP BY hunter),
    anchors AS (SELECT hunter FROM hunters WHERE name = 'Ilvane Torquessith'),
    seeks AS (SELECT DISTINCT hunter, cache FROM visits),
    located AS (SELECT DISTINCT cache, town FROM visits),
    mentions AS (
        SELECT line_no, is_new, if(kind = 'Hunter', name, NULL) AS name, kind, src, dst
        FROM visits, LATERAL (VALUES
            ('Hunter', hunter, ''), ('Treasure', cache, ''), ('City', town, ''), ('Country', land, ''),
            ('SEEKS', hunter, cache), ('LOCATED_IN', cache, town), ('IN_COUNTRY', town, land)) e(kind, src, dst)),
    links AS (
        SELECT x.town AS city, y.town AS other_city, count(DISTINCT a.hunter) AS shared_hunters
        FROM seeks a JOIN seeks b ON a.hunter = b.hunter AND a.cache <> b.cache
        JOIN located x ON x.cache = a.cache JOIN located y ON y.cache = b.cache
        WHERE x.town <> y.town GROUP BY 1, 2),
    sizes AS (SELECT hunter, count(*) AS size FROM seeks GROUP BY hunter),
    pairs AS (
        SELECT a.hunter AS hunter_a, b.hunter AS hunter_b, count(*) AS shared_treasures,
               count(*) / (x.size + y.size - count(*)) AS similarity, least(x.size, y.size) AS smaller
        FROM seeks a JOIN seeks b ON a.cache = b.cache AND a.hunter <> b.hunter
        JOIN sizes x ON x.hunter = a.hunter JOIN sizes y ON y.hunter = b.hunter
        GROUP BY a.hunter, b.hunter, x.size, y.size)"""

GRAPH_ELEMENTS = f"""{_GRAPH}
    SELECT kind, src, dst, first(name ORDER BY line_no) AS full_name FROM mentions GROUP BY ALL"""

MERGED_GRAPH_ELEMENTS = f"""{_GRAPH}
    SELECT kind, src, dst, first(name ORDER BY m.is_new, line_no) AS full_name, bool_and(m.is_new) AS is_new
    FROM mentions m GROUP BY kind, src, dst"""

LINE_STATUS_COUNTS = f"""{_GRAPH}
    SELECT export_date,
           CASE WHEN len(v) <> 6 THEN 'malformed'
                WHEN NOT list_bool_and([regexp_full_match(v[i], '0x[0-9a-fA-F]{{32}}') FOR i IN [1, 3, 4]])
                     THEN 'bad_id'
                WHEN l.id IS NULL THEN 'unknown_log'
                WHEN hex(l.hunter_id) = upper(v[1][3:]) AND hex(l.treasure_id) = upper(v[4][3:]) THEN 'ok'
                ELSE 'mismatch' END AS status,
           count(*) AS line_count
    FROM parsed LEFT JOIN (SELECT DISTINCT * FROM treasure_log) l ON hex(l.id) = upper(v[3][3:])
    GROUP BY 1, 2"""

EXPORT_MANIFEST = rf"""
    SELECT date_trunc('month', received_at)::DATE AS month, count(*) AS records,
           count(DISTINCT hunter_id) AS hunters, count(DISTINCT treasure_id) AS treasures,
           count(DISTINCT regexp_replace(concat_ws(' ', first_name, last_name), '[\r\n]', ' ', 'g')) AS hunter_names,
           count(DISTINCT regexp_replace(coalesce(city_name, ''), '[\r\n]', ' ', 'g')) AS city_names
    FROM {LOGS_WITH_CITY} l JOIN user_table u ON u.id = l.hunter_id
    JOIN city USING (city_id) JOIN country ON code = country_code
    GROUP BY 1"""

LINKED_CITY = f"""{_GRAPH}
    SELECT other_city, shared_hunters FROM links WHERE city = 'Velmorath' ORDER BY 2 DESC, 1 LIMIT 1"""

BEST_LINK_OF_EVERY_CITY = f"""{_GRAPH}
    FROM links QUALIFY row_number() OVER (PARTITION BY city ORDER BY shared_hunters DESC, other_city) = 1"""

FELLOW_HUNTERS = f"""{_GRAPH}
    SELECT b.hunter AS hunter_id, h.name AS fellow_hunter, count(DISTINCT b.cache) AS shared_treasures
    FROM anchors JOIN seeks a USING (hunter) JOIN seeks b ON a.cache = b.cache AND a.hunter <> b.hunter
    JOIN hunters h ON h.hunter = b.hunter
    GROUP BY 1, 2 ORDER BY 3 DESC, 1"""

HUNTER_PAIRS = f"""{_GRAPH}
    SELECT * EXCLUDE (smaller) FROM pairs WHERE hunter_a < hunter_b AND shared_treasures >= 3"""

SIMILAR_HUNTERS = f"""{_GRAPH}
    SELECT hunter_a, hunter_b, similarity FROM pairs WHERE hunter_a < hunter_b AND smaller >= 5 AND similarity >= 0.5"""

TREASURE_SUGGESTIONS = f"""{_GRAPH}
    SELECT hunter AS hunter_id, row_number() OVER (PARTITION BY hunter ORDER BY fellows DESC, cache)::INT AS position,
           cache AS treasure_id, fellows
    FROM (SELECT hunter_a AS hunter, cache, count(*) AS fellows FROM pairs JOIN seeks s ON s.hunter = hunter_b
          WHERE shared_treasures >= 3 AND similarity >= 0.1 GROUP BY 1, 2) votes
    ANTI JOIN seeks USING (hunter, cache)
    QUALIFY position <= 5"""

HUNTER_COMPONENTS = f"""{_GRAPH},
    reached AS (
        SELECT hunter, hunter AS origin FROM hunters h
        WHERE NOT EXISTS (FROM pairs WHERE hunter_a = h.hunter AND hunter_b < h.hunter)
        UNION
        SELECT hunter_b, origin FROM reached JOIN pairs ON hunter_a = hunter WHERE origin < hunter_b),
    members AS (SELECT hunter, min(origin) AS component FROM reached GROUP BY hunter)
    SELECT hunter AS hunter_id, component, c.hunters, treasures
    FROM members JOIN (SELECT component, count(DISTINCT hunter) AS hunters, count(DISTINCT cache) AS treasures
                       FROM members JOIN seeks USING (hunter) GROUP BY component) c USING (component)"""
