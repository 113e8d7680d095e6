"""A quality report that grows with each load of address files.

Every load leaves one row of partial results: its counts, and a sketch of its
postcodes, which merges with those of other loads.  The report adds these rows
up, so it never reads the addresses of an earlier load again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text as X
from ..session import store, work_dir
from ..sources.tables import Tables
from .addresses import validated_addresses

SKETCH_BITS = 14  # 2^14 registers, a standard error of 0.8 %
COUNTS = ["n_points", "null_original", "zero_original", "orphans", "matches", "conflicts"]
RUNNING = {"total_so_far": "n_points", "orphans_so_far": "orphans", "matches_so_far": "matches", "conflicts_so_far": "conflicts"}


def in_blocks(df: DataFrame, key: str, name: str) -> DataFrame:
    """Store ``df`` in blocks of successive keys of about equal size, numbered in ``block`` in the order of their keys."""
    return store(df.repartitionByRange(key).withColumn("block", F.spark_partition_id()), name)


def with_loads(addresses: DataFrame) -> DataFrame:
    """Add ``first_gid``, the lowest gid of each address's load: a longest run of rows, by gid, of one ``source_file``.

    Runs are found within blocks of rows; a block whose first file continues that
    of the block before it takes over the start of that run.
    """
    rows = in_blocks(addresses, "gid", "addresses_by_gid")
    ordered = Window.partitionBy("block").orderBy("gid")
    file = F.struct("source_file")  # a struct tells a missing name from a missing row
    starts = ~F.lag(file).over(ordered).eqNullSafe(file)
    rows = rows.withColumn("start", F.when(starts, F.col("gid"))).withColumn("start", F.last("start", ignorenulls=True).over(ordered))

    blocks = rows.groupBy("block").agg(F.min("gid").alias("head"), F.min_by(file, "gid").alias("first_file"), F.max_by(file, "gid").alias("last_file"), F.max("start").alias("last_start"))
    by_block = Window.orderBy("block")  # one row per block
    blocks = blocks.withColumn("continues", F.lag("last_file").over(by_block).eqNullSafe(F.col("first_file")))
    own = F.when(~F.col("continues") | (F.col("last_start") > F.col("head")), F.col("last_start"))
    blocks = blocks.withColumn("own", own).withColumn("carried", F.last("own", ignorenulls=True).over(by_block.rowsBetween(Window.unboundedPreceding, -1)))
    heads = blocks.where("continues").select("block", F.col("head").alias("start"), "carried")
    return rows.join(heads, ["block", "start"], "left").withColumn("first_gid", F.coalesce("carried", "start")).drop("block", "start", "carried")


def add_loads(validated: DataFrame, partials: str) -> None:
    """Add the partial results of new loads to the folder ``partials``.

    ``validated`` holds whole loads, with gids above those of all earlier ones:
    ``gid, source_file, postcode_original, postcode_validado, flag_postcode_match``.
    """
    rows = with_loads(validated.select("gid", "source_file", "postcode_original", "postcode_validado", "flag_postcode_match"))
    original, flag = F.col("postcode_original"), F.col("flag_postcode_match")
    counts = [F.count(F.lit(1)), F.count_if(original.isNull()), F.count_if(X.is_zero_placeholder("postcode_original")), F.count_if(F.col("postcode_validado").isNull()), F.count_if(flag), F.count_if(~flag)]
    # sketches pass over empty text, so each value gets a letter in front
    codes = F.hll_sketch_agg(F.concat(F.lit("c"), original), F.lit(SKETCH_BITS)).alias("codes")
    loads = rows.groupBy("first_gid").agg(F.first("source_file").alias("source_file"), *(c.alias(n) for n, c in zip(COUNTS, counts, strict=True)), codes)
    loads.write.mode("append").parquet(partials)


def report_by_load(spark: SparkSession, partials: str) -> DataFrame:
    """Each load's own counts, and those of all loads up to it, from the stored partial results alone."""
    loads = in_blocks(spark.read.parquet(partials), "first_gid", "loads_in_order")
    merged = F.hll_union_agg("codes")
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    blocks = loads.groupBy("block").agg(*(F.sum(c).alias(c) for c in RUNNING.values()), merged.alias("codes"))
    blocks = blocks.select("block", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in RUNNING.values()), F.when(F.count("codes").over(earlier) > 0, merged.over(earlier)).alias("codes_before"))

    so_far = Window.partitionBy("block").orderBy("first_gid").rowsBetween(Window.unboundedPreceding, 0)
    running = loads.select("first_gid", "source_file", "block", *COUNTS, *(F.sum(c).over(so_far).alias(n) for n, c in RUNNING.items()), merged.over(so_far).alias("codes")).join(blocks, "block")
    codes = F.when(F.col("codes_before").isNull(), F.col("codes")).otherwise(F.hll_union("codes", "codes_before"))
    return running.select("first_gid", "source_file", *COUNTS, *((F.col(n) + F.col(f"{c}_before")).alias(n) for n, c in RUNNING.items()), F.hll_sketch_estimate(codes).alias("postcodes_so_far"))


def quality_report_by_load(spark: SparkSession, base: str) -> DataFrame:
    """Store the partial results of every load of the address table and report on them in order."""
    files = Tables(spark, base).address_points.select("gid", "source_file")
    partials = work_dir(spark, "load_results")
    add_loads(validated_addresses(spark, base).join(files, "gid"), partials)
    return report_by_load(spark, partials)
