"""Ordered scans that stay parallel when one key holds a large share of rows.

A window partitioned by owner (or by owner and task) sends every row of that
key to one task; with a kiosk account holding a tenth or more of all rows that
task becomes the job.  These scans split each key's rows into chunks of the
ordering column, scan every chunk in its own partition, and add the totals of
the preceding chunks, which come from a small per-chunk aggregate.  For an
ordinary key the whole key is one chunk and the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one key scanned by one task, at most; ordering values are distinct
# per key, so a chunk of this many consecutive values holds at most this many rows.
CHUNK = 1 << 17

_BUCKET = "__scan_bucket"


def _bucket(order_col: str, chunk: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(chunk)).cast("long")


def ordinal(df: DataFrame, keys: Sequence[str], order_col: str, out: str,
            chunk: int = CHUNK, bucket: Column | None = None, whole: bool = False) -> DataFrame:
    """Adds ``out``: zero-based position of each row among its key's rows by ``order_col``.

    ``order_col`` must be an integer column whose values are distinct within a
    key.  Rows are chunked by ``order_col`` value ranges of ``chunk``, or by
    ``bucket`` when given (an expression that never decreases along ``order_col``).
    ``whole`` says that every key's rows fit one task; they are then scanned in one piece.
    """
    keys = list(keys)
    if whole:
        return df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(order_col)) - 1)
    with_bucket = df.withColumn(_BUCKET, bucket if bucket is not None else _bucket(order_col, chunk))
    chunk_keys = keys + [_BUCKET]
    before = (
        with_bucket.groupBy(*chunk_keys).agg(F.count(F.lit(1)).alias("__n"))
        .withColumn("__before", F.coalesce(
            F.sum("__n").over(Window.partitionBy(*keys).orderBy(_BUCKET)
                              .rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
        .drop("__n")
    )
    within = F.row_number().over(Window.partitionBy(*chunk_keys).orderBy(order_col)) - 1
    return (
        with_bucket.withColumn("__within", within)
        .join(before, chunk_keys)
        .withColumn(out, (F.col("__before") + F.col("__within")).cast("int"))
        .drop(_BUCKET, "__before", "__within")
    )


def running(df: DataFrame, keys: Sequence[str], order_col: str,
            sums: dict[str, Column] | None = None,
            lasts: dict[str, Column] | None = None,
            inclusive: bool = False, chunk: int = CHUNK,
            bucket: Column | None = None, whole: bool = False) -> DataFrame:
    """Adds prefix aggregates over each key's rows ordered by ``order_col``.

    ``sums`` maps an output name to an expression summed over the preceding
    rows; ``lasts`` maps an output name to an expression whose latest non-NULL
    value among the preceding rows is taken.  With ``inclusive`` the current row
    counts as preceding itself.  ``order_col`` values must be distinct per key.

    Rows are chunked by ``order_col`` value ranges of ``chunk``, or by ``bucket``
    when given: any expression that never decreases along ``order_col`` within
    a key (a day number for time-ordered logs, for instance).  ``whole`` says that
    every key's rows fit one task; they are then scanned in one piece.
    """
    keys = list(keys)
    sums = sums or {}
    lasts = lasts or {}
    frame_end = Window.currentRow if inclusive else -1
    if whole:
        before = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, frame_end)
        return df.select("*", *[F.coalesce(F.sum(expr).over(before), F.lit(0)).alias(n) for n, expr in sums.items()],
                         *[F.last(expr, ignorenulls=True).over(before).alias(n) for n, expr in lasts.items()])
    staged = df.withColumn(_BUCKET, bucket if bucket is not None else _bucket(order_col, chunk))
    for name, expr in {**sums, **lasts}.items():
        staged = staged.withColumn(f"__v_{name}", expr)
    chunk_keys = keys + [_BUCKET]

    aggs = [F.sum(f"__v_{n}").alias(f"__cs_{n}") for n in sums]
    aggs += [F.max_by(f"__v_{n}", F.when(F.col(f"__v_{n}").isNotNull(), F.col(order_col))).alias(f"__cl_{n}")
             for n in lasts]
    over_chunks = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = staged.groupBy(*chunk_keys).agg(*aggs)
    for n in sums:
        summary = summary.withColumn(f"__ps_{n}", F.coalesce(F.sum(f"__cs_{n}").over(over_chunks), F.lit(0)))
    for n in lasts:
        summary = summary.withColumn(f"__pl_{n}", F.last(f"__cl_{n}", ignorenulls=True).over(over_chunks))
    summary = summary.select(*chunk_keys, *[f"__ps_{n}" for n in sums], *[f"__pl_{n}" for n in lasts])

    in_chunk = (Window.partitionBy(*chunk_keys).orderBy(order_col)
                .rowsBetween(Window.unboundedPreceding, frame_end))
    for n in sums:
        staged = staged.withColumn(f"__is_{n}", F.coalesce(F.sum(f"__v_{n}").over(in_chunk), F.lit(0)))
    for n in lasts:
        staged = staged.withColumn(f"__il_{n}", F.last(f"__v_{n}", ignorenulls=True).over(in_chunk))
    out = staged.join(summary, chunk_keys)
    for n in sums:
        out = out.withColumn(n, F.col(f"__ps_{n}") + F.col(f"__is_{n}"))
    for n in lasts:
        out = out.withColumn(n, F.coalesce(F.col(f"__il_{n}"), F.col(f"__pl_{n}")))
    helper = [c for c in out.columns if c.startswith("__")]
    return out.drop(*helper)
