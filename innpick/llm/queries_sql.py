"""Brute-force DuckDB reference SQL for queries in :mod:`innpick.llm.queries`.

Assumes ids are unique. The last two statements cover only the columns that SQL can express.
"""

from __future__ import annotations

from innpick.llm.quality_rules import (
    BOILERPLATE_PHRASES,
    MENU_SEPARATOR,
    PUNCTUATION_RUN,
    SENTENCE_END,
)

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_SENTENCE_END_SQL = SENTENCE_END.replace("'", "''")

QUALITY_RULES_SQL = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format("text")} AS words FROM documents
), starts AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM starts
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(run) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word_no) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word_no FROM repeated) GROUP BY doc_id
), lines AS (
    SELECT doc_id, unnest(split) AS line, unnest(range(len(split))) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS split FROM docs)
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS t FROM lines
), judged AS (
    SELECT *, CASE
        WHEN t = '' THEN NULL
        WHEN len(regexp_extract_all(t, '{MENU_SEPARATOR}')) > greatest(1, length(t) / 40)
            THEN 'navigation'
        WHEN length(t) <= 200 AND regexp_matches(lower(t), '{"|".join(BOILERPLATE_PHRASES)}')
            THEN 'boilerplate'
        WHEN NOT regexp_matches(right(t, 8), '{_SENTENCE_END_SQL}\z')
            AND NOT regexp_matches(right(t, length(t) // 10), '{_SENTENCE_END_SQL} ')
            OR len(regexp_extract_all(t, '{PUNCTUATION_RUN}')) > greatest(1, length(t) / 40)
            THEN 'punctuation'
        END AS failed
    FROM trimmed
), by_lines AS (
    SELECT doc_id,
        count(*) FILTER (t != '') - count(DISTINCT line) FILTER (t != '') AS n_dup_lines,
        count(*) FILTER (failed = 'navigation') AS n_navigation_lines,
        count(*) FILTER (failed = 'boilerplate') AS n_boilerplate_lines,
        count(*) FILTER (failed = 'punctuation') AS n_punctuation_lines,
        coalesce(sum(length(t)) FILTER (failed IS NOT NULL), 0)::BIGINT AS lost_chars,
        sum(length(t)) AS chars,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (failed IS NULL), '') AS clean
    FROM judged GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    n_dup_lines, coalesce(covered.n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND 100 * lost_chars <= 40 * chars AS kept,
    n_navigation_lines, n_boilerplate_lines, n_punctuation_lines, lost_chars,
    sha256(clean) AS clean_sha256
FROM docs JOIN by_lines USING (doc_id) LEFT JOIN covered USING (doc_id)
"""

_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SHINGLE_CLUSTERS_SQL = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, {_WORDS_SQL.format(_LOWERCASE_SQL)} AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM docs
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place = 0 OR place + 2 < n
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id != y.doc_id GROUP BY a, b
), links AS (
    SELECT a, b FROM common JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * n >= 90 * (x.size + y.size - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, size AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id) AS n_links,
    doc_id = (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS kept
FROM sizes
"""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH docs AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY bare ORDER BY n DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY bare) AS group_size, doc_id = keep_id AS kept,
    sha256(bare) AS text_sha256
FROM docs
"""

ARCHIVED_PAYLOADS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    IF(payload_bytes >= 100 AND first_id != page_id, 'revisit', 'response') AS record_type,
    IF(record_type = 'revisit', first_id, NULL) AS refers_to
FROM payloads
"""

SOURCE_SIZES_SQL = f"""
SELECT doc_id, len({_WORDS_SQL.format("text")}) AS size,
    (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""
