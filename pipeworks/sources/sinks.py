"""Writers for curated tables, exports and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pipeworks.sources.tables import CSV_FORMAT

#: An empty text is written as two quotes, a NULL as nothing.
CSV_WRITTEN = CSV_FORMAT | {"emptyValue": '""'}


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, order_by: list | None = None,
              partition_by: Sequence[str] = ()) -> None:
    """Overwrite a headered CSV export, with a folder for each value of ``partition_by``.

    With ``order_by`` the rows are range-sorted across part files, so reading the part
    files in name order gives the requested total order.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").options(**CSV_WRITTEN).partitionBy(*partition_by).csv(path)


def write_json(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a JSON-lines export; ``single_file`` is for one-row reports."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").json(path)
