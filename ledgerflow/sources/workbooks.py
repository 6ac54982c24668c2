"""Workbook drops as Spark rows: files of a landing folder, and their sheet rows decoded per file.

``landing_workbooks`` reads a folder, once or as a stream. ``decode_values`` turns the
bytes of each file into one header row and one row per line of every sheet, with the
sheets of a file spread over tasks; ``named_lines`` then names each line's cells by its
sheet's headers, in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import base_name
from ledgerflow.session import ship_package

FILES_SCHEMA = "file_id long, path string, modification_time timestamp, length long, content binary"
# The columns of Spark's own listing of files.
BINARY_FILES = "path string, modificationTime timestamp, length long, content binary"

# Rows per Arrow batch handed back to Spark while a workbook streams out.
_ROWS_PER_BATCH = 4096


def landing_workbooks(spark: SparkSession, folder: str, stream: bool = False, glob: str = "*.xlsx") -> DataFrame:
    """The files directly in ``folder`` whose name matches ``glob`` (case-sensitive), with their bytes.

    As a stream, each file is read once when it has landed. Contents are only read where
    they are used. ``path`` is ``folder`` as given and the file's name; ``file_id`` is a hash of
    path and upload time, so a file that is uploaded again counts as new. A missing folder
    gives no rows.
    """
    reader = (spark.readStream.schema(BINARY_FILES) if stream else spark.read).format("binaryFile").option(
        "pathGlobFilter", glob).option("recursiveFileLookup", "false")
    try:
        files = reader.load(folder)
    except AnalysisException:
        return spark.createDataFrame([], FILES_SCHEMA)
    path = F.concat(F.lit(folder.rstrip("/") + "/"), base_name("path"))
    return files.select(F.xxhash64(path, "modificationTime").alias("file_id"), path.alias("path"),
                        F.col("modificationTime").alias("modification_time"), "length", "content")


VALUES_SCHEMA = ("file_id long, sheet_no int, sheet_name string, row_no int, from_1904 boolean, "
                 "readable boolean, values array<string>")

_VALUES_ARROW = pa.schema([
    ("file_id", pa.int64()), ("sheet_no", pa.int32()), ("sheet_name", pa.string()), ("row_no", pa.int32()),
    ("from_1904", pa.bool_()), ("readable", pa.bool_()), ("values", pa.list_(pa.string())),
])


SHEETS_SCHEMA = "file_id long, sheet_no int, content binary"
_SHEETS_ARROW = pa.schema([("file_id", pa.int64()), ("sheet_no", pa.int32()), ("content", pa.binary())])


def _split_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from ledgerflow.sources.xlsx_cells import single_sheets

    def sheets_of(content: bytes) -> Iterator[tuple]:
        try:
            yield from single_sheets(content)
        except Exception:
            # No readable workbook: passed on as a sheet without content, to be reported.
            yield None, None

    for batch in batches:
        for at in range(batch.num_rows):
            file_id = batch["file_id"][at].as_py()
            for sheet_no, content in sheets_of(batch["content"][at].as_py()):
                yield pa.RecordBatch.from_pydict(
                    {"file_id": [file_id], "sheet_no": [sheet_no], "content": [content]}, schema=_SHEETS_ARROW)


def _decode_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from ledgerflow.sources.xlsx_cells import uses_1904_dates, value_rows

    def rows_of(file_id: int, only: int, content: bytes) -> Iterator[tuple]:
        # Whatever a damaged file raises, it is that file's fault: it is reported, not loaded.
        try:
            from_1904 = uses_1904_dates(content)
            for sheet_no, sheet, row_no, values in value_rows(content, only):
                yield file_id, sheet_no, sheet, row_no, from_1904, True, values
        except Exception:
            yield file_id, None, None, None, None, False, None

    for batch in batches:
        for at in range(batch.num_rows):
            rows = rows_of(*(batch[name][at].as_py() for name in ("file_id", "sheet_no", "content")))
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*chunk), _VALUES_ARROW, strict=True)],
                    schema=_VALUES_ARROW)


def decode_values(files: DataFrame) -> DataFrame:
    """Cell values of every sheet row of ``files`` (``file_id, content``); ``row_no`` 0 holds the headers.

    A file that is no readable workbook gives a row with ``readable`` false; rows read
    before the damage may come with it, so callers leave out such files whole.
    """
    spark = files.sparkSession
    ship_package(spark)
    # Decoding costs far more than the packed bytes suggest. A stated number of partitions
    # keeps adaptive execution from gathering small sheets in few tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sheets = files.select("file_id", "content").mapInArrow(_split_sheets, SHEETS_SCHEMA)
    return sheets.repartition(tasks, "file_id", "sheet_no").mapInArrow(_decode_values, VALUES_SCHEMA)


def header_cells(decoded: DataFrame) -> DataFrame:
    """Header cells as typed: ``file_id, sheet_name, col_pos, header``."""
    return decoded.filter("row_no = 0").select("file_id", "sheet_name", F.posexplode("values").alias("col_pos", "header"))


def named_lines(decoded: DataFrame, name_of: Callable[[Column], Column], columns: list[str]) -> DataFrame:
    """Lines with the text of ``columns``, found by their sheet's headers after ``name_of``.

    A column that the sheet lacks is NULL; of two with one name the first counts.
    """
    names = decoded.filter("row_no = 0").select("file_id", "sheet_no", F.transform("values", name_of).alias("names"))
    lines = decoded.filter("row_no > 0").join(names, ["file_id", "sheet_no"])
    return lines.select("file_id", "sheet_name", "row_no", "from_1904", *[
        F.get("values", (F.array_position("names", F.lit(name)) - 1).cast("int")).alias(name) for name in columns])
