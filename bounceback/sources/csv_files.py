"""Reader for CSV files with a header row. Parsing is consistent regardless of file size.

Quoted fields may contain newlines, so each file is read by a single task; tables with multiple
part files are still read in parallel. If every record is known to be on one line, enable
``SINGLE_LINE_SETTING`` in the session config so Spark can also split individual files across tasks.
"""

from pyspark.sql import DataFrame, SparkSession

from bounceback.sources.formats import READ_OPTIONS

SINGLE_LINE_SETTING = "spark.bounceback.csvSingleLineRecords"


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder of part files as string columns named by the header."""
    reader = spark.read.options(**READ_OPTIONS["csv"])
    if spark.conf.get(SINGLE_LINE_SETTING, "false").lower() == "true":
        return reader.csv(path, multiLine=False)
    header = spark.read.text(path, lineSep="\n").first()
    # Set CRLF explicitly, as Spark's auto-detection would also normalize it inside quoted fields.
    return reader.csv(
        path, lineSep="\r\n" if header and header.value.endswith("\r") else None
    )
