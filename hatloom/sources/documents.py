"""The common front of the reports: a header table joined to its child lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def document_lines(
    headers: DataFrame,
    lines: DataFrame,
    prefix: str,
    docstatus: int | None = None,
    date_col: str | None = None,
    from_date=None,
    to_date=None,
    equals: dict[str, object] | None = None,
) -> DataFrame:
    """Lines of the headers that pass every given filter, header columns prefixed.

    Filters apply to the header: ``docstatus``, whole days ``[from_date, to_date]``
    on ``date_col`` (either bound optional), and ``equals`` (column to value).
    Lines join on ``parent = name``; lines without a header are dropped. The
    filters are plain predicates on the header scan, so Parquet pushes them down.
    """
    h = headers
    if docstatus is not None:
        h = h.where(F.col("docstatus") == docstatus)
    if date_col is not None and from_date is not None:
        h = h.where(F.to_date(F.col(date_col)) >= F.lit(from_date).cast("date"))
    if date_col is not None and to_date is not None:
        h = h.where(F.to_date(F.col(date_col)) <= F.lit(to_date).cast("date"))
    for col, value in (equals or {}).items():
        h = h.where(F.col(col) == F.lit(value))
    h = h.select(*[F.col(c).alias(prefix + c) for c in h.columns])
    return h.join(lines, h[prefix + "name"] == lines["parent"])
