"""Console output for inspecting jobs. Rows are fetched to the driver one partition at a time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def print_labelled(df: DataFrame, label: str) -> None:
    """Print each row as ``label> column=value, ...``."""
    for row in df.toLocalIterator():
        fields = ", ".join(f"{name}={value}" for name, value in row.asDict().items())
        print(f"{label}> {fields}")


def format_record_line(label: str, record_name: str, *fields: str) -> Column:
    """Build a struct of ``label`` and a ``line`` formatted as ``label> Record(value,value)``, with nulls as "null"."""
    values = F.concat_ws(
        ",", *[F.coalesce(F.col(name).cast("string"), F.lit("null")) for name in fields]
    )
    return F.struct(
        F.lit(label).alias("label"),
        F.concat(F.lit(f"{label}> {record_name}("), values, F.lit(")")).alias("line"),
    )


def print_lines(df: DataFrame) -> None:
    """Print the ``line`` column of each row."""
    for row in df.select("line").toLocalIterator():
        print(row.line)
