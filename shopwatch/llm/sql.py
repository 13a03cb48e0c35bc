"""Brute-force reference implementations of the corpus queries in DuckDB SQL, used by the tests to check results."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _word_window_ctes(width: int, text: str = "text") -> str:
    """Build the CTEs ``words`` (one row per word) and ``windows`` (one row per window of ``width`` words)."""
    return f"""
    lists AS (SELECT doc_id, {_WORDS_SQL.format(text=text)} AS words FROM documents),
    words AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM lists),
    windows AS (
        SELECT doc_id, place,
            string_agg(word, ' ') OVER (
                PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS run,
            n_words >= {width} AS is_full
        FROM words QUALIFY place = 0 OR place + {width} <= n_words)"""


REPEATED_PASSAGES = f"""
WITH {_word_window_ctes(20)},
repeats AS (
    SELECT * FROM windows WHERE is_full QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place, true AS gone FROM repeats)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_word_window_ctes(5, _LOWERCASE_TEXT_SQL)},
shingles AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM (SELECT DISTINCT doc_id, run FROM windows)),
links AS (
    SELECT a.doc_id AS node, b.doc_id AS peer FROM shingles a JOIN shingles b USING (run)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, peer FROM reach JOIN links ON node = other)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reach.doc_id) AS n_shingles,
    min(other) AS component_id, doc_id = min(other) AS kept
FROM reach GROUP BY doc_id
"""

SIMILAR_VECTOR_GROUPS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x != 0 FOR x IN embedding])),
links AS (
    SELECT a.vec_id AS node, b.vec_id AS peer FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93),
reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, peer FROM reach JOIN links ON node = other)
SELECT vec_id, (SELECT count(*) FROM links WHERE node = vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""

QUALITY_VERDICTS = rf"""
WITH {_word_window_ctes(8)},
in_repeats AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 8)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)),
lines AS (
    SELECT *, regexp_replace(lower(line), '[^\pL\pM\pN]+', '', 'g') AS normalised
    FROM (SELECT doc_id, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line FROM documents)),
boilerplate AS (
    SELECT * FROM lines
    QUALIFY normalised != '' AND count(DISTINCT content) OVER (PARTITION BY source, normalised)
        > greatest(3, 0.01 * count(DISTINCT content) OVER (PARTITION BY source)))
SELECT doc_id,
    (SELECT count(*) FROM words WHERE doc_id = d.doc_id) AS n_words,
    (SELECT coalesce(sum(length(word)), 0)::BIGINT FROM words WHERE doc_id = d.doc_id) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    (SELECT count(*) - count(DISTINCT line)
        FROM lines WHERE doc_id = d.doc_id AND regexp_matches(line, '[^\x20\x09-\x0D]')) AS n_dup_lines,
    (SELECT count(*) FROM in_repeats WHERE doc_id = d.doc_id) AS n_repeat_words,
    (SELECT count(*) < 20 OR 100 * count(r.place) > 30 * count(*)
        FROM words LEFT JOIN in_repeats r USING (doc_id, place) WHERE doc_id = d.doc_id) AS base_failed,
    (SELECT count(*) >= 20 AND 100 * count(r.place) <= 30 * count(*)
        FROM words LEFT JOIN in_repeats r USING (doc_id, place) WHERE doc_id = d.doc_id)
        AND 2 * (SELECT coalesce(sum(strlen(line)), 0) FROM boilerplate WHERE doc_id = d.doc_id)
            <= strlen(text) AS kept,
    (SELECT count(*) FROM boilerplate WHERE doc_id = d.doc_id) AS n_removed_lines
FROM documents d
"""
