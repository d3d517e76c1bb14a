"""Headed CSV files: reading with a declared schema and writing with checks.

Text is never trimmed and never typed by inference (inference would turn the
zip code '02134' into 2134).  Missing values are written as ``NA``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_COMMON = {
    "header": "true",
    "nullValue": "NA",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def _texts(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, StringType)]


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether any quoted field holds a line break.  Quotes inside fields are
    doubled, so only a line that such a field leaves open or closes has an odd
    number of them.  The files are split for this scan."""
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_text(spark: SparkSession, path: str, schema: StructType | str, null_text: str = "NA", breaks: bool | None = None) -> DataFrame:
    """Read headed CSV with a declared schema (no inference); ``null_text`` is
    NULL, and so is any text that its column's type can't hold.

    Where quoted fields hold line breaks, each file is read whole by one task.
    Otherwise large files are split over many tasks.  ``breaks`` says which;
    when it is not given, a scan of the lines finds out.
    """
    whole = spans_lines(spark, path) if breaks is None else breaks
    return spark.read.options(**_COMMON | {"nullValue": null_text}).option("multiLine", str(whole).lower()).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder, one part file per partition.  The path must
    be new: this never replaces existing data."""
    df.write.options(**_COMMON).mode("errorifexists").csv(path)


def write_csv_checked(spark: SparkSession, df: DataFrame, path: str, null_text: str = "NA") -> DataFrame:
    """Write ``df`` as CSV, read it back with the same schema and check that
    the row count survived the round trip; returns the rows as read back.

    While the source rows are written, they are counted and searched for line
    breaks, without which the files can be split when read.  Where texts are
    never NULL, a ``null_text`` that none has keeps a stored 'NA' as text."""
    written = Observation()
    broken = F.lit(False)
    for name in _texts(df.schema):
        broken = broken | F.coalesce(F.col(f"`{name}`").rlike("[\\r\\n]"), F.lit(False))
    write_csv(df.observe(written, F.count(F.lit(1)).alias("n"), F.max(broken).alias("breaks")), path)
    back = read_csv_text(spark, path, df.schema, null_text, bool(written.get["breaks"]))
    n_back, n_source = back.count(), written.get["n"]
    if n_back != n_source:
        raise IOError(f"CSV round trip of {path} read {n_back} rows, expected {n_source}")
    return back
