"""Headed CSV corpora that survive a round trip.

Written values keep quotes, commas, backslashes, carriage returns, line breaks, surrounding
white space and all of Unicode; null and the empty string stay distinct (null is written as an
unquoted empty field, the empty string as ``""``); timestamps keep microseconds. A quoted field may
span lines, so one task reads a file: repartition afterwards for parallel work.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tonality.sources.workspace import ship_package

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: Columns that a file may have beyond the declared ones.
SPARE_COLUMNS = 100
# On reading, an unquoted empty field becomes this marker and then null, while a quoted empty
# field stays an empty string. No real value is expected to equal it.
_NULL_MARK = "\u0000tonality:null\u0000"

_COMMON = {
    "quote": '"', "escape": '"', "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite",
              partition_by: Sequence[str] = ()) -> None:
    """Write headed CSV files (one per task), overwriting by default."""
    w = df.write.mode(mode).options(**_COMMON, header="true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: StructType | str,
             na_values: Sequence[str] = (), required: Sequence[str] = (),
             bad_columns: str | None = None, original: str | None = None) -> DataFrame:
    """Read headed CSV files by column name; fails if a path is missing.

    A value belongs to the column that its own file's header names, so files may differ in the order
    of their columns. A declared column that a file lacks is null there, unless it is ``required``:
    then reading fails with the columns that the file has. Other columns are ignored.

    Text that does not fit a column's type gives null. ``bad_columns`` names a column that lists
    the columns for which this happened, and ``original`` one with the texts of such a row. Strings in
    ``na_values`` (for example NA, null, nan) become null; by default they stay text."""
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    texts = _texts_by_name(spark, path, [f.name for f in fields], required)
    if na_values:
        texts = texts.select(*(F.when(~F.col(f"`{f.name}`").isin(list(na_values)),
                                      F.col(f"`{f.name}`")).alias(f.name) for f in fields))
    values = [_typed(f).alias(f.name) for f in fields]
    unfit = F.filter(F.array(*(F.when(F.col(f"`{f.name}`").isNotNull() & _typed(f).isNull(),
                                      F.lit(f.name)) for f in fields)), lambda name: name.isNotNull())
    if bad_columns:
        values.append(unfit.alias(bad_columns))
    if original:
        row = F.struct(*(F.col(f"`{f.name}`") for f in fields))
        values.append(F.when(F.size(unfit) > 0, row).alias(original))
    return texts.select(*values)


def _typed(field: StructField) -> Column:
    text = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType):
        return text
    if isinstance(field.dataType, TimestampType):
        return F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))
    return text.try_cast(field.dataType)


def _texts_by_name(spark: SparkSession, path: str | Sequence[str], names: list[str],
                   required: Sequence[str]) -> DataFrame:
    """The columns ``names`` as text. Files are read without regard to their headers; the first row
    of each then tells which of its columns is which."""
    ship_package(spark)
    width = len(names) + SPARE_COLUMNS
    places = StructType([StructField(f"c{i}", StringType()) for i in range(width)])
    rows = (spark.read.schema(places).options(**_COMMON, header="false", multiLine="true",
                                              nullValue=_NULL_MARK).csv(path)
            .select("*", F.col("_metadata.file_path").alias("file")))

    def arrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, header = None, []
        for batch in batches:
            files = batch.column("file").to_pylist()
            start = 0
            while start < len(files):
                stop = start + 1
                while stop < len(files) and files[stop] == files[start]:
                    stop += 1
                part = batch.slice(start, stop - start)
                if files[start] != current:
                    current = files[start]
                    header = [each[0].as_py() for each in part.columns[:width]]
                    lacking = [name for name in required if name not in header]
                    if lacking:
                        raise ValueError(f"{current} lacks {', '.join(lacking)}; its columns are "
                                         f"{', '.join(filter(None, header))}")
                    part = part.slice(1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(header.index(name)) if name in header
                     else pa.nulls(part.num_rows, pa.string()) for name in names], names=names)
                start = stop

    return rows.mapInArrow(arrange, StructType([StructField(name, StringType()) for name in names]))
