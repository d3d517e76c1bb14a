"""Every subject's current pain score, kept up to date while entries arrive.

Spark keeps each subject's last two days with a score as state, for many
subjects at once.  A day is never forgotten for an earlier one, so late,
repeated and unordered entries lead to the same state.  Whenever a subject's
days change, a numbered version is appended to a Parquet table, whose sink
commits each micro-batch once; after a stop or a lost executor the stream goes
on from its checkpoint.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortkit.functions.text import parse_number, parse_text_date
from cohortkit.operators.records import latest_single
from cohortkit.session import lasting_dir

ENTRY_SCHEMA = "SubjectID string, _TDATE string, _AVERAGE string"
# Spark hands groups to Python one by one, at some milliseconds each, so that
# subjects share this many groups.  What is stored depends on the number.
GROUPS = 2048
STATE = "version long, days binary"
CHANGES = "SubjectID string, version long, latest_day int, latest_average double, previous_day int, previous_average double"
VERSIONS = "SubjectID string, version long, latest_date date, latest_average double, previous_date date, previous_average double"


def dated_scores(entries: DataFrame) -> DataFrame:
    """Entries with a readable date and an average from 0 to 10."""
    typed = entries.select("SubjectID", parse_text_date("_TDATE").alias("day"), parse_number("_AVERAGE").alias("average"))
    return typed.where("SubjectID is not null and day is not null and average between 0 and 10")


def _last_two_days(days: pd.DataFrame) -> pd.DataFrame:
    """Each subject's last two days, latest first, with the greatest average
    of the day and the version that brought it first."""
    best = days.sort_values(["day", "average", "version"], ascending=[False, False, True]).drop_duplicates(["SubjectID", "day"])
    return best.groupby("SubjectID", sort=False).head(2).reset_index(drop=True)


def _take_in(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add entries to the days of a group of subjects; returns who changed."""
    version, stored = state.get if state.exists else (0, None)
    version += 1
    known = [pd.read_feather(io.BytesIO(stored))] if stored else []
    for frame in frames:
        known = [_last_two_days(pd.concat([*known, frame[["SubjectID", "day", "average"]].assign(version=version)]))]
    days = known[0]
    changed = days[days["SubjectID"].isin(days.loc[days["version"] == version, "SubjectID"])]
    if len(changed):
        packed = io.BytesIO()
        days.to_feather(packed)
        state.update((version, packed.getvalue()))
        later = changed["SubjectID"].duplicated()
        both = changed[~later].merge(changed[later], "left", "SubjectID", suffixes=("", "_before"))
        yield pd.DataFrame({
            "SubjectID": both["SubjectID"], "version": version, "latest_day": both["day"], "latest_average": both["average"],
            "previous_day": both["day_before"].astype("Int32"), "previous_average": both["average_before"],
        })


def start_pain_status(spark: SparkSession, source: str, folder: str, files_per_batch: int = 256) -> StreamingQuery:
    """Take in all entry files that have landed in ``source`` since the last
    run with the same ``folder``, which holds the versions and the progress."""
    stream = spark.readStream.schema(ENTRY_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    group = F.pmod(F.xxhash64("SubjectID"), F.lit(GROUPS))
    scores = dated_scores(stream).withColumns({"group": group, "day": F.unix_date("day")})
    changes = scores.groupBy("group").applyInPandasWithState(_take_in, CHANGES, STATE, "append", GroupStateTimeout.NoTimeout)
    dates = {f"{which}_date": F.date_from_unix_date(f"{which}_day") for which in ("latest", "previous")}
    versions = changes.withColumns(dates).select(*(c.split()[0] for c in VERSIONS.split(", ")))
    writer = versions.writeStream.format("parquet").option("path", f"{folder}/statuses").option("checkpointLocation", f"{folder}/progress")
    return writer.outputMode("append").trigger(availableNow=True).start()


def read_pain_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each subject's latest version, with the change between its two days."""
    versions = spark.read.schema(VERSIONS).parquet(f"{folder}/statuses")
    change = (F.col("latest_average") - F.col("previous_average")).alias("change")
    return latest_single(versions, "SubjectID", "version", []).drop("version").select("*", change)


def current_pain_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream what is new of the pain inventory and return the status after it."""
    folder = lasting_dir(spark, "pain_status", data_dir)
    # Braces make the path a pattern, which may name one file or a folder.
    query = start_pain_status(spark, f"{data_dir.rstrip('/')}/{{bpi_entries.parquet}}", folder)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_pain_status(spark, folder)
