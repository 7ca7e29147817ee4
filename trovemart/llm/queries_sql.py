"""DuckDB reference queries over ``documents`` that define the expected output of the exact text jobs."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_TEXT = "coalesce(text, '')"
_LOWER_TEXT = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def windows(size: int, text_expr: str = _TEXT) -> str:
    """Build SQL for the sliding window of up to ``size`` words at each 1-based ``place``, flagging full windows."""
    return f"""(
    SELECT *, string_agg(word, ' ') OVER ahead AS words, count(*) OVER ahead = {size} AS is_full
    FROM (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
          FROM (SELECT doc_id, {_WORDS.format(text_expr)} AS list FROM documents))
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING))"""


def covered_words_sql(size: int, partition_by: str) -> str:
    """Build SQL that flags each word covered by a window with a duplicate on the ``partition_by`` columns."""
    return f"""(
    SELECT doc_id, place, word,
           bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS {size - 1} PRECEDING) AS is_covered
    FROM (SELECT *, is_full AND count(*) OVER (PARTITION BY {partition_by}) > 1 AS is_repeat FROM {windows(size)}))"""


WORDS_OUTSIDE_REPEATS = f"""
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_covered) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_covered), '')) AS kept_sha256
    FROM documents LEFT JOIN {covered_words_sql(35, "words")} USING (doc_id) GROUP BY doc_id"""

BASE_MEASURES = f"""
    SELECT doc_id, len(list) AS n_words, coalesce(length(array_to_string(list, '')), 0) AS word_chars,
           len(regexp_extract_all({_TEXT}, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM (SELECT *, {_WORDS.format(_TEXT)} AS list,
                 [line FOR line IN string_split({_TEXT}, chr(10)) IF len({_WORDS.format("line")}) > 0] AS lines
          FROM documents)
    LEFT JOIN (SELECT doc_id, count(*) AS repeated FROM {covered_words_sql(5, "doc_id, words")} WHERE is_covered
               GROUP BY doc_id) USING (doc_id)"""

COMPONENTS_AND_LINKS = f"""
    WITH RECURSIVE
    shingles AS (SELECT DISTINCT doc_id, words FROM {windows(3, _LOWER_TEXT)} WHERE is_full OR place = 1),
    sizes AS (SELECT doc_id, count(words) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS (
        SELECT one, other
        FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
              FROM shingles a JOIN shingles b USING (words) WHERE a.doc_id != b.doc_id GROUP BY ALL)
        JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
        WHERE 100 * common >= 90 * (x.n + y.n - common)),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
    SELECT doc_id, n AS n_shingles, min(reached) AS component_id,
           (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
    FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n"""

SIMILARITY_COMPONENTS = f"SELECT * EXCLUDE (n_links) FROM ({COMPONENTS_AND_LINKS})"
