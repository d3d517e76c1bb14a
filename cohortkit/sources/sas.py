"""SAS extracts (``.sas7bdat`` and transport ``.xpt`` files) as a Spark data
source.

Each file is one input partition, read on an executor in chunks with pandas'
SAS reader, so many files load in parallel and no file passes through the
Spark driver.  Numbers arrive as doubles, text as strings, and SAS dates as
doubles counting days from 1960-01-01 unless the file marks them as dates
(``sas_date_columns`` turns named columns into dates).  Land the result as
Parquet once and read that from then on.

pandas' transport reader counts every all-blank 8-byte word in a file's last
80-byte card as padding, so a row ending there whose text fields are blank
on an 8-byte boundary can be missed; ``.sas7bdat`` files are not affected.
"""

from __future__ import annotations

import glob
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

SAS_EPOCH = "1960-01-01"


def _files(path: str) -> list[str]:
    found = sorted(glob.glob(path)) if any(ch in path for ch in "*?[") else [path]
    if len(found) == 1 and os.path.isdir(found[0]):
        found = sorted(glob.glob(os.path.join(found[0], "*.sas7bdat")) + glob.glob(os.path.join(found[0], "*.xpt")))
    return found


def _format_of(path: str) -> str:
    return "xport" if path.lower().endswith((".xpt", ".xport")) else "sas7bdat"


def _reader(path: str, encoding: str, chunksize: int):
    import pandas as pd

    return pd.read_sas(path, format=_format_of(path), encoding=encoding, chunksize=chunksize)


class SasPartition(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class SasReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"]
        self.encoding = options.get("encoding", "latin-1")
        self.chunksize = int(options.get("chunksize", "100000"))
        self.schema = schema

    def partitions(self):
        return [SasPartition(p) for p in _files(self.path)]

    def read(self, partition: SasPartition):
        import math

        names = [f.name for f in self.schema.fields]
        with _reader(partition.path, self.encoding, self.chunksize) as chunks:
            for chunk in chunks:
                cols = [chunk[n] if n in chunk.columns else None for n in names]
                for i in range(len(chunk)):
                    row = []
                    for f, col in zip(self.schema.fields, cols):
                        v = None if col is None else col.iat[i]
                        if v is None or (isinstance(v, float) and math.isnan(v)):
                            row.append(None)
                        elif isinstance(f.dataType, StringType):
                            row.append(v.decode(self.encoding) if isinstance(v, bytes) else str(v))
                        elif isinstance(f.dataType, TimestampNTZType):
                            row.append(v.to_pydatetime() if hasattr(v, "to_pydatetime") else v)
                        else:
                            row.append(float(v))
                    yield tuple(row)


class SasDataSource(DataSource):
    """``spark.read.format("sas").load(path_or_glob)``."""

    @classmethod
    def name(cls) -> str:
        return "sas"

    def schema(self):
        files = _files(self.options["path"])
        if not files:
            raise FileNotFoundError(self.options["path"])
        encoding = self.options.get("encoding", "latin-1")
        with _reader(files[0], encoding, 1) as chunks:
            head = next(iter(chunks))
        fields = []
        for name, dtype in head.dtypes.items():
            kind = dtype.kind
            if kind == "f" or kind in "iu":
                fields.append(StructField(name, DoubleType()))
            elif kind == "M":
                fields.append(StructField(name, TimestampNTZType()))
            else:
                fields.append(StructField(name, StringType()))
        return StructType(fields)

    def reader(self, schema: StructType):
        return SasReader(self.options, schema)


def read_sas(spark: SparkSession, path: str, sas_date_columns: tuple[str, ...] = (), encoding: str = "latin-1") -> DataFrame:
    """Read one SAS file, a folder of them or a glob, one task per file."""
    spark.dataSource.register(SasDataSource)
    df = spark.read.format("sas").option("encoding", encoding).load(path)
    epoch = F.lit(SAS_EPOCH).cast("date")
    return df.withColumns({c: F.date_add(epoch, F.col(c).cast("int")) for c in sas_date_columns}) if sas_date_columns else df
