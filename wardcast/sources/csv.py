"""The visit export as semicolon-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardcast import labels
from wardcast.sources.tables import RAW_TEXT_COLUMNS

CSV_SCHEMA = T.StructType(
    [T.StructField("visit_id", T.LongType())] + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
)
# A file is read whole by one task, so its size must not follow that of the table.
RECORDS_PER_FILE = 500_000
_CSV_OPTIONS = {"sep": ";", "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_visits_csv(visits: DataFrame, path: str) -> None:
    """Write visits as UTF-8 CSV with a header; fields holding ';', quotes or line breaks are quoted.

    Nulls are written as empty fields and white space is kept as it is (Spark
    trims it by default when writing); the folder is replaced. A file holds up
    to ``RECORDS_PER_FILE`` visits.
    """
    (
        visits.select(*[f.name for f in CSV_SCHEMA.fields])
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .csv(path)
    )


def read_visits_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the visit export with a declared all-text schema (no inference).

    Empty fields and the usual missing-value tokens become null; any other text
    is kept byte for byte, white space included. Records may span lines, so
    each file is read by one task; an export split into many files reads in
    parallel.
    """
    raw = (
        spark.read.schema(CSV_SCHEMA)
        .options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    tokens = F.array(*[F.lit(t) for t in labels.MISSING_TOKENS])
    return raw.select(
        "visit_id",
        *[F.when(F.array_contains(tokens, F.col(c)), F.lit(None)).otherwise(F.col(c)).alias(c) for c in RAW_TEXT_COLUMNS],
    )
