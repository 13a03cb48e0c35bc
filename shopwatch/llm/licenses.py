"""License detection with prioritized regex rules, as a single SQL expression with no shuffle or Python UDF.

A text with no keywords costs one set lookup per word. Otherwise, only the rules for each keyword found
are evaluated, on a bounded window of words starting there, so the cost is linear in the text length.
"""

import re
import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.llm.documents import with_fields
from shopwatch.llm.license_rules import RULES, Rule

# Maximum number of words a match can span.
MAX_MATCH_WORDS = 200

# Java regex uses a lookup table for enumerated characters but chained calls for ranges, which is many times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not re.match("[0-9a-z]", chr(code))
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"

# `lower` is much cheaper than `translate` but also changes non-ASCII letters, so use it only on ASCII text.
_LOWERCASE_TEXT_SQL = f"""IF(octet_length(text) = length(text), lower(text),
    translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'))"""


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, all ``detections``, the sorted ``licenses`` of unsuppressed detections, and a ``score``.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. Each detection
    has a ``rule`` (an index into ``rules``), ``label``, ``priority``, and the word offsets ``start`` and
    ``end`` (exclusive). It is ``suppressed`` if it overlaps a higher-priority detection or is contained in
    one of equal priority; for identical spans, the earlier rule takes precedence. The score is the highest
    priority divided by 100.

    Null or empty text yields no words, no detections and a score of 0. Each row is scanned independently
    and without truncation, so duplicate rows, null ids and long texts need no special handling.
    Empty input yields empty output. Other columns are preserved unless they share a name with an output column.
    """
    if not rules or not all(
        re.fullmatch(_WORD_PATTERN, rule.keyword) for rule in rules
    ):
        raise ValueError(
            "there must be rules, and each pattern must start with a plain lower-case word"
        )
    keywords_sql = ", ".join(
        map(_quote_sql_string, sorted({rule.keyword for rule in rules}))
    )
    matches_sql = f"""filter(
        transform(words, (word, start) -> IF(word IN ({keywords_sql}), {_matches_at_word(rules)}, array())),
        matches -> size(matches) > 0)"""
    detections_sql = f"IF(arrays_overlap(words, array({keywords_sql})), {_let('places', matches_sql, _RESOLVED_MATCHES_SQL)}, array())"
    scan_sql = _let(
        "words",
        f"regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_quote_sql_string(_WORD_PATTERN)}, 0)",
        f"named_struct('n_words', bigint(size(words)), 'detections', {detections_sql})",
    )
    return with_fields(docs, F.expr(scan_sql), _build_result_columns)


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct labels of an array of detections."""
    return F.array_sort(F.array_distinct(detections["label"]))


def _build_result_columns(scan: Column) -> dict[str, Column]:
    detections = scan["detections"]
    return {
        "n_words": scan["n_words"],
        "detections": detections,
        "licenses": distinct_labels(
            F.filter(detections, lambda detection: ~detection["suppressed"])
        ),
        "score": F.coalesce(F.array_max(detections["priority"]), F.lit(0)) / 100,
    }


def _matches_at_word(rules: Sequence[Rule]) -> str:
    """Build SQL that matches the rules for keyword ``word`` against ``words`` at offset ``start``."""
    exprs_by_keyword = defaultdict(list)
    for index, rule in enumerate(rules):
        extract_sql = f"regexp_extract(ahead, {_quote_sql_string(f'^(?:{rule.pattern})(?= )')}, 0)"
        rule_fields_sql = f"'rule', {index}, 'label', {_quote_sql_string(rule.label)}, 'priority', {rule.priority}"
        exprs_by_keyword[rule.keyword].append(
            f"named_struct({rule_fields_sql}, 'found', {extract_sql})"
        )
    when_clauses = " ".join(
        f"WHEN {_quote_sql_string(keyword)} THEN array({', '.join(exprs)})"
        for keyword, exprs in exprs_by_keyword.items()
    )
    candidates_sql = _let(
        "ahead",
        f"array_join(slice(words, start + 1, {MAX_MATCH_WORDS}), ' ') || ' '",
        f"CASE word {when_clauses} END",
    )
    return f"""transform(filter({candidates_sql}, tried -> tried.found != ''), hit -> named_struct(
        'rule', hit.rule, 'label', hit.label, 'priority', hit.priority,
        'start', start, 'end', start + size(split(hit.found, ' '))))"""


# `places` holds one non-empty array of matches per start offset, so the overlap check needs only a bounded slice.
_RESOLVED_MATCHES_SQL = f"""flatten(transform(places, (matches, place) -> transform(matches, own -> named_struct(
    'rule', own.rule, 'label', own.label, 'priority', own.priority, 'start', own.start, 'end', own.end,
    'suppressed', exists(
        slice(places, greatest(place - {MAX_MATCH_WORDS}, 0) + 1,
            least(place, {MAX_MATCH_WORDS}) + own.end - own.start),
        rivals -> exists(rivals, rival -> rival.end > own.start AND rival.start < own.end AND (
            rival.priority > own.priority
            OR rival.priority = own.priority AND rival.start <= own.start AND rival.end >= own.end
                AND (rival.end - rival.start > own.end - own.start OR rival.rule < own.rule))))))))"""


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in SQL so it is evaluated once. Spark could inline a column into a loop in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
