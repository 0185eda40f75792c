"""Scalar functions over binlog bytes and cells, composed from built-in Spark expressions.

Each function takes Spark SQL expressions (usually column names) and returns one for use in ``selectExpr``,
``where`` or ``F.expr``. They are built as SQL strings because they nest inside lambdas and can reach hundreds of
nodes, each of which would need a separate JVM call with the ``Column`` API. None of them depends on
the session's time zone, locale or ANSI mode.
"""

from rowtide.functions.cells import as_binary, as_double, as_long, as_text, as_timestamp
from rowtide.functions.records import image_text, record, texts

__all__ = [
    "as_binary",
    "as_double",
    "as_long",
    "as_text",
    "as_timestamp",
    "image_text",
    "record",
    "texts",
]
