"""Checkpointing, caching and other helpers that avoid recomputing expensive steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.session import new_shared_subfolder, get_shared_folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that the result survives executor loss.

    Intended for reduced data that is read by several branches of a plan or by several jobs.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def write_and_reread(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back; replaces :func:`materialize` in iterative joins.

    A checkpoint inherits its plan's size estimate, which each self-join squares, until planning
    takes longer than execution. Reading from Parquet resets the estimate to the actual size.
    """
    spark = rows.sparkSession
    path = new_shared_subfolder(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context, e.g. while writing to several sinks.

    Lineage is preserved, so Spark can recompute partitions after executor loss.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    Predicate pushdown inlines a projected expression into a filter once per reference. Spark
    cannot do that through a generator, so the values are produced by a single-row generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, F.inline(F.array(values)))
