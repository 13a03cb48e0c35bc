"""Line removal for text columns. Lines are delimited by ``\\n`` and numbered from 0."""

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopwatch.llm.documents import text_bytes
from shopwatch.llm.tasks import map_to_struct


def text_without_lines(line_numbers: Column) -> Column:
    """Remove the given lines from ``text``. If ``line_numbers`` is null, the text is unchanged and stays in the JVM."""
    result = map_to_struct(
        _delete_lines,
        "text BINARY",
        F.when(line_numbers.isNotNull(), text_bytes()),
        line_numbers,
    )
    return F.coalesce(result["text"].cast("string"), F.col("text"))


def _delete_lines(rows: Iterator[tuple]) -> Iterator[tuple]:
    for text, line_numbers in rows:
        if line_numbers is not None:
            to_delete = set(line_numbers)
            text = b"\n".join(
                line
                for index, line in enumerate(text.split(b"\n"))
                if index not in to_delete
            )
        yield (text,)
