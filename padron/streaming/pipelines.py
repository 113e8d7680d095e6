"""Continuous versions of the loads, as Structured Streaming file-source queries.

Each pipeline reads newly arrived files of rows with ``readStream`` and
handles every micro-batch with the same DataFrame code as the batch job
(``foreachBatch``).  Progress lives in the checkpoint location.  A batch
writes its output as a new committed attempt keyed by its batch id
(:mod:`padron.sinks.commits`); readers take one committed attempt per batch,
so a batch replayed after a restart never adds rows twice and nothing
written earlier is deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import addresses as A
from ..operators.spatial import stored_index
from ..plans import archives as AP
from ..plans import csv_addresses as C
from ..session import store
from ..sinks.commits import committed_keys, read_committed, write_attempt
from ..sources import archives as AR


def run_file_stream(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str,
                    handle: Callable[[DataFrame, int], None], max_files_per_trigger: int | None = None) -> None:
    """Process every file now in ``source`` that the checkpoint has not seen, then stop."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.load(source).writeStream
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def batch_key(batch_id: int) -> str:
    return f"batch_id={batch_id:012d}"


def read_batches(spark: SparkSession, out: str, columns: list[str]) -> DataFrame:
    """All committed micro-batch outputs below ``out``."""
    df = read_committed(spark, out)
    if df is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns)).select(*columns)
    return df.select(*columns)


# ---------------------------------------------------------------------------
# address validation
# ---------------------------------------------------------------------------

def validation_handler(labelled: DataFrame, out: str) -> Callable[[DataFrame, int], None]:
    """Validate each micro-batch of address rows against the fixed labelled postal layer, indexed once."""
    index = stored_index(A.area_layer(labelled), A.AREA_KEYS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = A.stage(batch)
        validated = A.validate(staged, labelled, index).select(
            "gid", "postcode_original", "postcode_validado", "estado_name", "municipio_name", "flag_postcode_match")
        write_attempt(validated, out, batch_key(batch_id))
    return handle


VALIDATION_COLUMNS = ["gid", "postcode_original", "postcode_validado", "estado_name", "municipio_name", "flag_postcode_match"]


def stream_validate(spark: SparkSession, source: str, schema: T.StructType, labelled: DataFrame,
                    out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    run_file_stream(spark, source, schema, checkpoint, validation_handler(labelled, out), max_files_per_trigger)
    return read_batches(spark, out, VALIDATION_COLUMNS)


# ---------------------------------------------------------------------------
# CSV geocoding
# ---------------------------------------------------------------------------

def csv_handler(postal: DataFrame, out: str) -> Callable[[DataFrame, int], None]:
    """Parse, quarantine and geocode each micro-batch of whole CSV files; the fixed postal areas are indexed once."""
    index = stored_index(C.area_layer(postal), C.AREA_KEYS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = store(C.parse_lines(batch), "parsed_lines")
        write_attempt(C.quarantine(parsed), out + "/quarantine", batch_key(batch_id))
        write_attempt(C.geocode(C.loaded_records(parsed), postal, index), out + "/records", batch_key(batch_id))
    return handle


def stream_geocode(spark: SparkSession, source: str, schema: T.StructType, postal: DataFrame, out: str,
                   checkpoint: str, max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    run_file_stream(spark, source, schema, checkpoint, csv_handler(postal, out), max_files_per_trigger)
    return (read_batches(spark, out + "/records", C.RECORD_COLUMNS),
            read_batches(spark, out + "/quarantine", ["source_file", "line_no", "reason"]))


# ---------------------------------------------------------------------------
# archive ingest with member upserts
# ---------------------------------------------------------------------------

FILE_ID_SHIFT = 1 << 32


def archive_handler(state: str) -> Callable[[DataFrame, int], None]:
    """Expand each micro-batch of archives and upsert members by name (greatest full path wins).

    The bytes of a member stay where its batch wrote them, below
    ``state/members``; later batches compare names and paths only, and read the
    bytes of those shapefile sets that a new member belongs to.  These sets are
    decoded and committed as ``state/table`` rows of the batch.  A reader keeps,
    per shapefile, the rows of the latest batch that wrote it.  Every file gets
    a stable id on first sight (``state/file_ids``), and
    ``gid = id * 2**32 + record_no`` stays unique across restarts.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        expanded = spark.read.parquet(write_attempt(AR.expand(batch), state + "/arrived", _version(batch_id)))
        write_attempt(expanded.where(F.col("error").isNotNull()).drop("content"), state + "/failures", batch_key(batch_id))
        write_attempt(AR.route_contents(expanded), state + "/members", _version(batch_id))
        past = [k for k in committed_keys(spark, state + "/members") if k <= _version(batch_id)]
        names = read_committed(spark, state + "/members", past).select("member", "chain", "v")
        base = F.regexp_extract("member", r"^([^.]*)", 1).alias("base")
        kept = names.groupBy("member").agg(F.max_by(F.struct("chain", "v"), F.struct("chain", "v")).alias("k")).select("member", "k.*", base)
        wanted = kept.join(kept.where(F.col("v") == batch_id).select("base").distinct(), "base", "left_semi").drop("base")
        wanted = spark.read.parquet(write_attempt(wanted, state + "/touched", _version(batch_id)))
        batches = [_version(r.v) for r in wanted.select("v").distinct().collect()]
        if not batches:
            return
        sets = AR.shapefile_sets(read_committed(spark, state + "/members", batches).join(wanted, ["member", "chain", "v"], "left_semi"))
        decoded = spark.read.parquet(write_attempt(AR.decode_sets(sets), state + "/decoded", _version(batch_id)))
        ids = _file_ids(spark, state, decoded, batch_id)
        recs = decoded.where(F.col("record_no").isNotNull()).join(ids, "source_file")
        cols = [F.col("attributes")[c].alias(c) for c in AP.ADDRESS_COLUMNS]
        rows = recs.select("source_file", "record_no", (F.col("file_id") * F.lit(FILE_ID_SHIFT) + F.col("record_no")).alias("gid"),
                           *cols, "geom", F.lit(batch_id).alias("written_in"))
        written = decoded.where(F.col("record_no").isNull()).select("source_file", F.lit(batch_id).alias("written_in"), "error", "fields")
        write_attempt(rows, state + "/table", batch_key(batch_id))
        write_attempt(written, state + "/report", batch_key(batch_id))
    return handle


def _version(batch_id: int) -> str:
    return f"v={batch_id:012d}"


def _latest(spark: SparkSession, root: str, before: int) -> DataFrame | None:
    """The committed version with the greatest batch number below ``before``."""
    keys = [k for k in committed_keys(spark, root) if int(k.split("=", 1)[1]) < before]
    if not keys:
        return None
    return read_committed(spark, root, [keys[-1]]).drop("v", "attempt")


def _file_ids(spark: SparkSession, state: str, decoded: DataFrame, batch_id: int) -> DataFrame:
    known = _latest(spark, state + "/file_ids", batch_id)
    names = decoded.select("source_file").distinct()
    if known is None:
        start = 0
        new = names
    else:
        start = known.agg(F.max("file_id")).first()[0] or 0
        new = names.join(known, "source_file", "left_anti")
    from pyspark.sql import Window
    new_ids = new.withColumn("file_id", F.row_number().over(Window.orderBy("source_file")).cast("long") + F.lit(start))
    allids = new_ids if known is None else known.unionByName(new_ids)
    return spark.read.parquet(write_attempt(allids, state + "/file_ids", _version(batch_id)))


def current_rows(spark: SparkSession, state: str) -> DataFrame:
    """Per shapefile, the rows written by the latest batch that decoded it (none if that decode failed).

    As in a batch load, the first readable file in natural order says which
    columns have values.
    """
    table = read_committed(spark, state + "/table")
    report = read_committed(spark, state + "/report")
    if table is None or report is None:
        return spark.createDataFrame([], "source_file string, record_no bigint, gid bigint, tipovial string, nomvial string, "
                                         "numext string, nomasen string, cp string, geom array<struct<x:double,y:double>>")
    latest = report.groupBy("source_file").agg(F.max_by(F.struct("written_in", "error", "fields"), "written_in").alias("w")).select("source_file", "w.*")
    readable = latest.where(F.col("error").isNull())
    first = AR.natural_order(readable, "source_file").orderBy("rank").limit(1).join(readable, "source_file").first()
    fields = first["fields"] if first else []
    cols = [F.col(c) if c in fields else F.lit(None).cast("string").alias(c) for c in AP.ADDRESS_COLUMNS]
    return table.join(readable, ["source_file", "written_in"], "left_semi").select("source_file", "record_no", "gid", *cols, "geom")


def stream_ingest(spark: SparkSession, source: str, schema: T.StructType, state: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    run_file_stream(spark, source, schema, checkpoint, archive_handler(state), max_files_per_trigger)
    return current_rows(spark, state)
