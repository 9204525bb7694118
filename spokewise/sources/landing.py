"""Write-once CSV landing and lossless read-back.

A slice lands at <root>/<schema>/<table>/<yyyy-MM-dd>.csv (or full_data.csv
for a full extract) as a folder of CSV part files written by the executors.
An existing object is never overwritten, and an empty slice writes nothing.
The dialect keeps values exact: a header line, double-quote quoting with
quotes doubled, `\\N` for NULL and `""` for an empty string, blanks kept,
microsecond timestamps and plain decimals.  A text that reads like the NULL
marker, possibly behind more backslashes, gets one more backslash in the file.
Reading back uses the declared schema and infers nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spokewise.specs import TableSpec

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
READ_OPTIONS = {
    **{k: v for k, v in WRITE_OPTIONS.items() if k != "emptyValue"},
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def object_path(root: str, spec: TableSpec, day: dt.date | None) -> str:
    name = "full_data" if day is None else day.isoformat()
    return f"{root.rstrip('/')}/{spec.schema}/{spec.name}/{name}.csv"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _texts(df: DataFrame, pattern: str, change: str) -> DataFrame:
    """`df` with `change` made to all of its texts that match `pattern`."""

    def column(name: str, is_text: bool) -> Column:
        return F.regexp_replace(f"`{name}`", pattern, change).alias(name) if is_text else F.col(f"`{name}`")

    return df.select(*[column(f.name, isinstance(f.dataType, StringType)) for f in df.schema])


def land_csv(df: DataFrame, root: str, spec: TableSpec, day: dt.date | None = None) -> tuple[str, bool]:
    """Land a slice once; returns (path, written).  Existing objects and empty slices are left alone.

    A folder without Spark's success marker was left by a write that died.  It
    is no landed object, and landing stops until it has been moved away.
    """
    path = object_path(root, spec, day)
    spark = df.sparkSession
    if path_exists(spark, f"{path}/_SUCCESS"):
        return path, False
    if path_exists(spark, path):
        raise RuntimeError(f"half-written object: {path}")
    if df.isEmpty():
        return path, False
    _texts(df.select(*[f"`{c}`" for c in spec.columns]), r"^(\\+N)$", r"\\$1").write.mode("ignore").options(**WRITE_OPTIONS).csv(path)
    return path, True


def read_landed_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """A landed object read back with its declared schema."""
    return _texts(spark.read.schema(spec.ddl).options(**READ_OPTIONS).csv(path), r"^\\(\\+N)$", "$1")
