"""Helpers for building document keys and joining per-document results back to the input rows.

Operators that compare documents use the composite key ``doc``: the id and a hash of the text. Rows
with the same id and text are one document and get the same result. Rows that share only the id are
distinct documents. Documents are ordered by id, with the hash as a deterministic tie-breaker.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DOC_TYPE = "STRUCT<id: BIGINT, version: INT>"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def doc_key() -> Column:
    """Build the ``doc`` key from ``doc_id`` and a hash of ``text``."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("id"), F.hash("text").alias("version")
    )


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def has_words() -> Column:
    """Return whether ``text`` contains a non-whitespace character."""
    return F.coalesce(F.col("text").rlike(WORD), F.lit(False))


def get_comparable_documents(docs: DataFrame) -> DataFrame:
    """Return each distinct ``doc`` with its UTF-8 ``text``. Null ids cannot be ordered and are excluded."""
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    return deduplicate_by_doc(
        docs_with_id.select(doc_key().alias("doc"), text_bytes().alias("text"))
    )


def deduplicate_by_doc(df: DataFrame) -> DataFrame:
    """Keep one row per ``doc`` so that heavily duplicated rows do not skew downstream tasks.

    First scans only the id column. If all ids are unique, the input is returned without being shuffled.
    """
    duplicate_ids = df.groupBy(F.col("doc")["id"]).count().filter("count > 1")
    return df if duplicate_ids.isEmpty() else df.dropDuplicates(["doc"])


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_fields(
    df: DataFrame, struct: Column, derive_columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Evaluate ``struct`` once per row and add the columns that ``derive_columns`` builds from it."""
    temp_col = unused_column_name(df, "value")
    return (
        df.withColumn(temp_col, struct)
        .withColumns(derive_columns(F.col(temp_col)))
        .drop(temp_col)
    )


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
    join_key: Column | None = None,
    once: bool = False,
) -> DataFrame:
    """Left-join ``findings`` to ``docs`` and call ``transform`` with the joined rows and a findings struct column.

    The struct is null for unmatched documents. ``findings`` must have at most one row per ``doc``, which is
    matched against ``join_key`` (``doc_key()`` by default). With ``once``, deduplicate to one row per document.
    """
    left_key, right_key, temp_col = (
        unused_column_name(docs, name) for name in ("doc", "found_for", "found")
    )
    left = docs.withColumn(left_key, doc_key() if join_key is None else join_key)
    if once:
        row_number = F.row_number().over(
            Window.partitionBy(left_key).orderBy(
                F.xxhash64(F.struct("*").cast("string"))
            )
        )
        left = (
            left.withColumn(temp_col, row_number)
            .filter(F.col(temp_col) == 1)
            .drop(temp_col)
        )
    right = findings.select(
        F.col("doc").alias(right_key),
        F.struct(*findings.drop("doc").columns).alias(temp_col),
    )
    return transform(
        left.join(right, F.col(left_key) == F.col(right_key), "left"), F.col(temp_col)
    ).drop(left_key, right_key, temp_col)
