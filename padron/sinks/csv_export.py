"""Comma-separated export of the address product.

Rules: a header line in every part file; fields separated by commas; a field
holding a comma, quote, carriage return, newline or a leading or trailing
blank is quoted with inner quotes doubled; NULL is an empty unquoted field and
the empty string is ``""``; text is UTF-8 and never trimmed.  Rows ascend by
gid within and across the ordered part files.

Each row is formatted into one line by column expressions.  Rows are cut
into contiguous gid ranges (from the exact min and max, a tiny aggregate);
each range gets a header line, is shuffled whole to one task, sorted there
and written as one text file in its own zero-padded range folder, so the
folders list in gid order and every file opens with a header.  Spark's CSV
writer is not used because it rewrites carriage returns inside quoted fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The reader maps an unquoted empty field to this marker (then to NULL) and a
# quoted empty field to ''; it is a control character no export contains.
NULL_MARK = "\u0001"

PRODUCT_COLUMNS = ["gid", "estado", "cidade", "via", "hnum", "nsvia", "latitude", "longitude", "postcode"]

PRODUCT_SCHEMA = T.StructType([
    T.StructField("gid", T.LongType()),
    T.StructField("estado", T.StringType()),
    T.StructField("cidade", T.StringType()),
    T.StructField("via", T.StringType()),
    T.StructField("hnum", T.StringType()),
    T.StructField("nsvia", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("postcode", T.StringType()),
])


def csv_field(col: Column) -> Column:
    """One field as CSV text under the export's quoting rules."""
    text = col.cast("string")
    needs_quotes = (text == "") | text.rlike(r'[,"\r\n]') | text.rlike(r"^\s") | text.rlike(r"\s$")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def write_product_csv(product: DataFrame, path: str, columns: list[str] | None = None,
                      rows_per_file: int = 1_000_000) -> None:
    """Write ordered CSV part files, each with one header line; ``path`` must not exist yet."""
    spark = product.sparkSession
    cols = columns or PRODUCT_COLUMNS
    header = ",".join(cols)
    bounds = product.agg(F.min("gid").alias("lo"), F.max("gid").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    lo, hi, n = bounds["lo"] or 0, bounds["hi"] or 0, bounds["n"] or 0
    files = max(1, -(-n // rows_per_file))
    step = max(1, -(-(hi - lo + 1) // files))
    body = product.select(
        F.floor((F.col("gid") - F.lit(lo)) / F.lit(step)).cast("long").alias("range_no"),
        F.lit(1).alias("header_last"),
        F.col("gid").alias("sort_gid"),
        F.concat_ws(",", *[csv_field(F.col(c)) for c in cols]).alias("value"),
    )
    heads = spark.range(files).select(
        F.col("id").alias("range_no"), F.lit(0).alias("header_last"),
        F.lit(None).cast("long").alias("sort_gid"), F.lit(header).alias("value"),
    )
    lines = body.unionByName(heads).withColumn("part", F.format_string("%012d", "range_no"))
    (lines.repartitionByRange(files, "part")
        .sortWithinPartitions("part", "header_last", "sort_gid")
        .select("part", "value")
        .write.mode("errorifexists").partitionBy("part").text(path))


def read_product_csv(spark: SparkSession, path: str, schema: T.StructType = PRODUCT_SCHEMA) -> DataFrame:
    """Read the export back with the same rules (quoted fields may span lines)."""
    return (
        spark.read.schema(schema)
        .option("header", True).option("quote", '"').option("escape", '"')
        .option("multiLine", True).option("mode", "FAILFAST").option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .option("nullValue", NULL_MARK).option("emptyValue", "")
        .csv(path)
    )
