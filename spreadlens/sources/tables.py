"""Stored tables: scan with an optional predicate, append, libsvm points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_scan(df: DataFrame, predicate: Column | None = None, columns: list[str] | None = None) -> DataFrame:
    """Rows of ``df`` matching ``predicate`` (all rows when None), projected to ``columns``.

    Expressed as a plain filter and projection so the Parquet reader gets the
    pushed filters and reads only the named columns.
    """
    out = df if predicate is None else df.where(predicate)
    return out.select(*columns) if columns else out


def posts_in_window(lang: str, start: str, end: str) -> Column:
    """Posts in language ``lang`` (exact match) created in ``[start, end)``."""
    return (
        (F.col("lang") == F.lit(lang))
        & (F.col("created_at") >= F.to_timestamp(F.lit(start)))
        & (F.col("created_at") < F.to_timestamp(F.lit(end)))
    )


def table_append(new_rows: DataFrame, path: str) -> DataFrame:
    """Append ``new_rows`` to the Parquet table at ``path``; returns the whole table.

    Existing files are left untouched: append only adds files.
    """
    new_rows.write.mode("append").parquet(path)
    return new_rows.sparkSession.read.parquet(path)


def libsvm_points(lines: DataFrame, n_features: int = 13, column: str = "line") -> DataFrame:
    """Parse libsvm text lines ``label i:v ...`` (1-based indices) into dense columns.

    Columns: ``label`` and ``f1`` .. ``f<n>``; absent indices are 0. Parsing is
    a split into a map per line, so it runs where the lines are read.
    """
    parts = F.split(F.trim(F.col(column)), r"\s+")
    pairs = F.filter(F.slice(parts, 2, F.size(parts)), lambda p: p.contains(":"))
    kv = F.map_from_entries(
        F.transform(
            pairs,
            lambda p: F.struct(
                F.substring_index(p, ":", 1).cast("int").alias("k"),
                F.substring_index(p, ":", -1).cast("double").alias("v"),
            ),
        )
    )
    return lines.select(
        F.element_at(parts, 1).cast("double").alias("label"),
        *[F.coalesce(F.try_element_at(kv, F.lit(i)), F.lit(0.0)).alias(f"f{i}") for i in range(1, n_features + 1)],
    )
