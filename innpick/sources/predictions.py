"""The prediction file: CSV headed ``orderid,predict_roomid``, with one row per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innpick.schema import ORDER, SEQ
from innpick.sources.deliveries import read_text_files
from innpick.sources.folders import VersionedFolder
from innpick.sources.tables import writer_with_success_marker

PREDICTED_ROOM = "predict_roomid"
CURRENT_POINTER = "_CURRENT"

_SCHEMA = f"{ORDER} string, {PREDICTED_ROOM} string"

# Use RFC 4180 quoting and preserve whitespace and empty strings so that any ID round-trips.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class PredictionFile:
    """Versioned predictions stored as CSV part files, each with a header.

    Reads use the latest committed version. For external consumers, the ``_CURRENT`` pointer file
    next to the version folders holds that version's folder name.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)

    def replace(self, predictions_df: DataFrame) -> DataFrame:
        """Write a new version and return the rows read back from it."""
        output_df = predictions_df.select(ORDER, PREDICTED_ROOM)
        path = self.folder.next_path("csv")
        writer_with_success_marker(output_df).options(**_CSV_OPTIONS).csv(path)
        self.folder.note(CURRENT_POINTER, path.rpartition("/")[2] + "\n")
        return self.read()

    def current_path(self) -> str:
        """Return the folder that holds the current CSV part files."""
        return self.folder.latest().path

    def read(self) -> DataFrame:
        """Read the current predictions."""
        reader = self.spark.read.schema(_SCHEMA).options(
            **_CSV_OPTIONS, multiLine="true"
        )
        return reader.csv(self.current_path()).fillna("")


def read_draft(spark: SparkSession, path: str) -> DataFrame:
    """Read one prediction per line from a CSV file or folder, with ``seq`` as the line order."""
    line = F.regexp_replace("line", "\r$", "")
    is_data = ~line.isin("", f"{ORDER},{PREDICTED_ROOM}")
    lines_df = read_text_files(spark, path, "*").filter(is_data)
    parsed_df = lines_df.select(
        SEQ, F.from_csv(line, _SCHEMA, {"escape": '"'}).alias("pick")
    )
    return parsed_df.select(SEQ, "pick.*").fillna("")
