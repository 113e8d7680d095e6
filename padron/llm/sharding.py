"""Contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm.running import running_totals


def balanced_shards(rows: DataFrame, shards: int, order: str, size: str) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (place in the shard, gapless from 0).

    Rows keep the sequence of ``order`` over shards and slots.  The running
    sum of ``size``, a non-null whole number, is cut at equal targets: a row
    goes to the shard that its middle falls into, so a shard misses its target
    by less than one row at either end.  Rows with a null ``order`` come
    first, and rows with equal ``order`` follow each other in any sequence.  With
    fewer rows than shards some shards stay empty.  Columns of ``rows`` that are
    called ``shard`` or ``slot`` are replaced, all others stay.
    """
    packed = rows.select(F.struct(*(f"`{c}`" for c in rows.columns if c.lower() not in ("shard", "slot"))).alias("row"),
                         F.col(order).alias("order"), F.col(size).alias("size"), F.lit(1).alias("one"))
    placed = running_totals(packed, ["order"], {"sum_before": "size", "rows_before": "one"})
    whole = placed.agg(F.sum("size")).first()[0] or 1
    middle = f"(2 * sum_before + size) * {shards} div (2 * {whole})"
    placed = placed.withColumn("shard", F.least(F.expr(middle), F.lit(shards - 1)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    return placed.join(F.broadcast(first), "shard").select("row.*", "shard", (F.col("rows_before") - F.col("first_row")).alias("slot"))
