"""Running totals over a whole table without bringing it into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from padron.llm.storage import stored


def running_totals(df: DataFrame, order: list[str], values: dict[str, str], group: str | None = None) -> DataFrame:
    """Add, for each ``values`` entry ``new: column``, the column's sum over all earlier rows.

    Earlier is by ``order``, within equal non-null ``group`` if one is given.
    The rows are cut into ranges of the order; only one total per range and
    group is accumulated globally, and each range adds up its own rows.  Rows
    that tie in ``order`` follow each other in any order.
    """
    key = F.lit(0) if group is None else F.col(group)
    ranged = df.repartitionByRange(*order).withColumns({"range_no": F.spark_partition_id(), "range_group": key})
    ranged = stored(ranged, "ranges")
    keys = ["range_no", "range_group"]
    totals = ranged.groupBy(*keys).agg(*(F.sum(c).alias(f"before_{new}") for new, c in values.items()))
    earlier = Window.partitionBy("range_group").orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumns({f"before_{new}": F.coalesce(F.sum(f"before_{new}").over(earlier), F.lit(0)) for new in values})
    above = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = {new: F.col(f"before_{new}") + F.coalesce(F.sum(c).over(above), F.lit(0)) for new, c in values.items()}
    return ranged.join(totals, keys).withColumns(sums).drop(*keys, *(f"before_{new}" for new in values))
