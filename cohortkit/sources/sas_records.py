"""Records of SAS files that arrive as rows of a table, one file each."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_ROWS = 20_000


def _open(content: bytes):
    return pd.read_sas(io.BytesIO(content), format="sas7bdat", encoding="infer", chunksize=CHUNK_ROWS)


def _is_whole(content: bytes) -> bool:
    """Whether the bytes are a SAS file with all records that it declares.

    What a damaged file raises depends on where it is damaged."""
    try:
        with _open(content) as chunks:
            return sum(len(c) for c in chunks) == chunks.row_count
    except Exception:
        return False


def sas_records(files: DataFrame, variables: str) -> DataFrame:
    """file_name, row_no and the ``variables`` (a schema) of every record.

    ``files`` holds file_name and content, the bytes of a .sas7bdat file.
    Variables that a file lacks are NULL, as are blank texts, which lose
    trailing spaces only.  An unreadable file (no SAS file, or cut short)
    gives one row with a NULL row_no.  Files are read on as many tasks as
    there are partitions, each in chunks after it has been found whole.
    """
    fields = StructType.fromDDL(variables)
    schema = StructType(StructType.fromDDL("file_name string, row_no long").fields + fields.fields)
    types = to_arrow_schema(schema)

    def rows(name: str, chunk: pd.DataFrame, numbers: Iterable[int | None]) -> pa.RecordBatch:
        columns = [pa.array([name] * len(chunk)), pa.array(numbers, pa.int64())]
        for variable in fields.names:
            kind = types.field(variable).type
            held = variable in chunk.columns
            columns.append(pa.array(chunk[variable], from_pandas=True).cast(kind) if held else pa.nulls(len(chunk), kind))
        return pa.RecordBatch.from_arrays(columns, types.names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file_name").to_pylist(), batch.column("content")):
                content = content.as_py()
                if content is None or not _is_whole(content):
                    yield rows(name, pd.DataFrame(index=[0]), [None])
                    continue
                done = 1
                with _open(content) as chunks:
                    for chunk in chunks:
                        yield rows(name, chunk, range(done, done + len(chunk)))
                        done += len(chunk)

    records = files.select("file_name", "content").mapInArrow(read, schema)
    texts = {f.name: F.rtrim(f.name) for f in fields if f.dataType.typeName() == "string"}
    return records.withColumns({n: F.when(t != "", t) for n, t in texts.items()})
