"""Table writes: replace, replace one date, append, create-if-missing, checkpoint record.

A table is a Parquet folder, given by its path, or a catalog table, given by its name
(``database.table``, without a slash). Writes go data first, then derived tables, then the
ledger and checkpoint, so a crash leads to a replay that insert-only merges and
per-date replacement absorb.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Rows that one task sorts. They are counted, since their compressed size says little about
#: the memory they take: a history repeats the same keys on every date.
TASK_ROWS = 1_000_000


def task_count(rows: int) -> int:
    """How many tasks ``rows`` are dealt over, at least one."""
    return max(1, -(-rows // TASK_ROWS))


def is_named(table: str) -> bool:
    """Whether a table is given by its catalog name and not by its path."""
    return "/" not in table


def _schema_path(path: str) -> str:
    # Spark readers skip names starting with '_', so the schema record sits inside the table.
    return f"{path}/_schema"


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The schema recorded when ``ensure_table`` created the table, if it did."""
    try:
        text = spark.read.text(_schema_path(path)).first()
    except AnalysisException:
        return None
    return T.StructType.fromJson(json.loads(text[0])) if text else None


def run_concurrently(*writes) -> None:
    """Run independent writes as concurrent Spark jobs; re-raise the first failure.

    Each write is a zero-argument callable. Spark schedules jobs submitted from
    separate threads side by side, so small writes overlap instead of queueing.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        futures = [pool.submit(w) for w in writes]
    for f in futures:
        f.result()


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table is stored at ``path`` or under that name, even one created empty."""
    if is_named(path):
        return spark.catalog.tableExists(path)
    if stored_schema(spark, path) is not None:
        return True
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table by path or name; a recorded schema lets an empty table read as empty."""
    if is_named(path):
        return spark.table(path)
    schema = schema or stored_schema(spark, path)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def bucket_count(spark: SparkSession, table: str) -> int | None:
    """Number of buckets of a catalog table; None if it has none."""
    found = spark.sql(f"describe table extended {table}").filter("col_name = 'Num Buckets'").first()
    return int(found.data_type) if found else None


def _replace_buckets(df: DataFrame, table: str, location: str, key: str) -> None:
    """Write ``df`` bucketed by ``key`` and point ``table`` to it.

    A new table gets one bucket per shuffle partition of the session, and keeps that
    number. Only a table's own definition can carry buckets, so the rows are written
    under a passing name, which then becomes the table or is given up.
    """
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    exists = spark.catalog.tableExists(table)
    buckets = bucket_count(spark, table) if exists else partitions
    if buckets < partitions:
        # Joins then shuffle to more partitions than buckets; gather each bucket again.
        df = df.repartition(buckets, key)
    passing = f"{table}_{uuid.uuid4().hex[:12]}"
    df.write.bucketBy(buckets, key).saveAsTable(passing, format="parquet", path=location)
    if exists:
        spark.sql(f"alter table {table} set location '{location}'")
        spark.catalog.refreshTable(table)
        spark.sql(f"drop table {passing}")
    else:
        spark.sql(f"alter table {passing} rename to {table}")


def replace_table(df: DataFrame, path: str, key: str | None = None) -> None:
    """Replace every row of the table, whatever its dates.

    A folder is overwritten in place. A catalog table gets a new location, and only then
    its name points there: readers find the old rows or the new ones, never none, and
    ``df`` may be computed from the old ones. Former locations are left to the
    warehouse's own clean-up. With ``key``, a new catalog table is bucketed by it: joins
    on that column then read the table where it lies, without a shuffle.
    """
    if not is_named(path):
        df.write.mode("overwrite").parquet(path)
        return
    spark = df.sparkSession
    database, name = path.split(".")
    location = f"{spark.catalog.getDatabase(database).locationUri}/{name}-{uuid.uuid4().hex[:12]}"
    if key is not None and (not spark.catalog.tableExists(path) or bucket_count(spark, path)):
        _replace_buckets(df, path, location, key)
        return
    df.write.parquet(location)
    if spark.catalog.tableExists(path):
        spark.sql(f"alter table {path} set location '{location}'")
        spark.catalog.refreshTable(path)
    else:
        spark.catalog.createTable(path, path=location, source="parquet", schema=df.schema)


def _gather(df: DataFrame, partition_col: str, sizes: dict[dt.date, int] | None) -> DataFrame:
    """Bring the rows of a partition together, in one task or in several of even size."""
    if not sizes:
        return df.hint("rebalance", F.col(partition_col))
    parts = task_count(max(sizes.values()))
    place = F.array_position(F.array(*[F.lit(value) for value in sizes]), F.col(partition_col)) - 1
    part = F.pmod(F.xxhash64(*[name for name in df.columns if name != partition_col]), F.lit(parts))
    return df.repartitionById(len(sizes) * parts, (place * parts + part).cast("int"))


def replace_partitions(df: DataFrame, path: str, partition_col: str = "file_date",
                       sizes: dict[dt.date, int] | None = None) -> None:
    """Replace only the partitions present in ``df``; other dates stay as they are.

    Re-running a date therefore never doubles its rows. Rows are first gathered by
    ``partition_col`` in parts of even size, so the files of a date grow with its rows
    and not with the number of tasks. ``sizes`` gives the number of rows of every date in
    ``df``, where it is known: a task then sorts at most about ``TASK_ROWS`` rows.
    """
    if is_named(path):
        ensure_table(df.sparkSession, df, path, partition_col)
        columns = [*(name for name in df.columns if name != partition_col), partition_col]
        gathered = _gather(df, partition_col, sizes).select(*columns)
        gathered.write.insertInto(path, overwrite=True)
        return
    (
        _gather(df, partition_col, sizes).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def append_rows(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Append rows to the table, creating it on first use."""
    writer = df.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    if is_named(path):
        # The option is kept with the table, for the overwrites of ``replace_partitions``.
        writer.saveAsTable(path, format="parquet", partitionOverwriteMode="dynamic")
    else:
        writer.parquet(path)


def append_history(df: DataFrame, path: str, replace_date: bool = False,
                   partition_col: str = "file_date", sizes: dict[dt.date, int] | None = None) -> None:
    """Add one or more dates of rows to a date-partitioned history.

    By default rows are appended, so re-running a date adds it again; with
    ``replace_date`` the dates present in ``df`` are replaced instead, and ``sizes`` may
    give their rows (see ``replace_partitions``).
    """
    if replace_date:
        replace_partitions(df, path, partition_col, sizes)
    else:
        append_rows(df, path, partition_col)


def ensure_table(spark: SparkSession, df: DataFrame, path: str,
                 partition_col: str | None = None) -> bool:
    """Create the table with ``df``'s schema unless one exists; True if created.

    Only the schema is used, so no input is read: the table starts as its folder and
    a schema record, which ``read_stored`` reads as an empty table. Rows are added
    later by appends, partitioned by ``partition_col``.
    """
    if table_exists(spark, path):
        return False
    if is_named(path):
        append_rows(spark.createDataFrame([], df.schema), path, partition_col)
        return True
    record = spark.createDataFrame([(df.schema.json(),)], "schema string")
    record.coalesce(1).write.mode("ignore").text(_schema_path(path))
    return True


CHECKPOINT_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("last_processed_date", T.StringType()),
    T.StructField("last_updated", T.StringType()),
])


def write_checkpoint(spark: SparkSession, path: str, job: str, last_date: dt.date,
                     now: dt.datetime | None = None) -> None:
    """Overwrite the job's checkpoint with one record: last date and UTC write time."""
    now = now or dt.datetime.now(dt.timezone.utc)
    record = [(job, last_date.isoformat(), now.replace(tzinfo=None).isoformat(timespec="microseconds"))]
    spark.createDataFrame(record, CHECKPOINT_SCHEMA).coalesce(1).write.mode("overwrite").json(path)


def read_checkpoint_file(spark: SparkSession, path: str) -> DataFrame:
    """The checkpoint records at ``path``; no rows when it was never written."""
    if not table_exists_json(spark, path):
        return spark.createDataFrame([], CHECKPOINT_SCHEMA)
    return spark.read.schema(CHECKPOINT_SCHEMA).json(path)


def table_exists_json(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(CHECKPOINT_SCHEMA).json(path).schema
        return True
    except AnalysisException:
        return False


def mark_processed(files: DataFrame, ledger: str, archive_folder: str, job: str,
                   landing_folder: str | None = None) -> None:
    """Record loaded files in the ledger, after their load committed.

    A file that the ledger already holds is not recorded again. Files are not moved; the
    ledger keeps where each one is archived. Later runs take as pending only files the
    ledger does not hold (see ``pending_files``).
    """
    rows = with_archive_path(
        files.select("file_id", "path", "modification_time", "file_date"), archive_folder, landing_folder
    ).withColumn("job", F.lit(job))
    if table_exists(files.sparkSession, ledger):
        rows = rows.join(read_stored(files.sparkSession, ledger).select("file_id"), "file_id", "left_anti")
    append_rows(rows, ledger)


def pending_files(spark: SparkSession, files: DataFrame, ledger: str) -> DataFrame:
    """Files the ledger does not hold by (path, modification_time).

    Keyed on both, so a re-upload under the same name counts as new.
    """
    if not table_exists(spark, ledger):
        return files
    done = read_stored(spark, ledger).select("path", "modification_time")
    return files.join(done, ["path", "modification_time"], "left_anti")


def with_archive_path(files: DataFrame, archive_folder: str, landing_folder: str | None = None) -> DataFrame:
    """Add where a loaded file is archived: the archive folder and its base name.

    With ``landing_folder``, the path below that folder is kept instead of the base name.
    """
    folder = archive_folder if archive_folder.endswith("/") else archive_folder + "/"
    kept = (F.substring_index("path", "/", -1) if landing_folder is None
            else F.expr(f"substring(path, {len(landing_folder) + 1})"))
    return files.withColumn("archive_path", F.concat(F.lit(folder), kept))
