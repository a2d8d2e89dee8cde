"""Export stored series as CSV files for download."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, translate, url_encode

from stillwell.operators.joins import join_lookup
from stillwell.schemas import DOUBLE, TEXT, TIME, build_schema
from stillwell.storage.csv import read_csv, write_csv
from stillwell.storage.versions import VersionLog

_LABEL_COLUMNS = (
    "network",
    "series_id",
    "site_name",
    "variable_name",
    "variable_units_abbreviation",
)
DOWNLOAD_SCHEMA = build_schema(
    **dict.fromkeys(_LABEL_COLUMNS, TEXT), ts=TIME, value=DOUBLE, utc_offset=DOUBLE
)


class DownloadExport:
    """A versioned CSV export at one location. A new export replaces the previous one only once it is complete."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.versions = VersionLog(spark, location)

    def export(self, points: DataFrame, catalog: DataFrame) -> None:
        """Write catalogued points with site, variable and unit, partitioned by network and sorted by series and time."""
        labels = catalog.filter(col("network") != "").select(*_LABEL_COLUMNS).distinct()
        # Partition values are plain ASCII and cannot collide, because url_encode never outputs "~".
        partition_col = translate(url_encode("network"), "%", "~").alias("label")
        labeled_points = join_lookup(points, labels, ["series_id"]).select(
            *DOWNLOAD_SCHEMA.names, partition_col
        )

        sort_cols = ["label", "series_id", "ts"]
        version = self.versions.current()
        folder = version.new_folder()
        sorted_points = labeled_points.repartitionByRange(
            *sort_cols
        ).sortWithinPartitions(*sort_cols)
        write_csv(sorted_points, self.versions.locate(folder), "label")
        self.versions.publish(version, [folder])

    def folder(self) -> str:
        """Return the folder to serve, which contains one ``label=<network>`` partition per network."""
        folders = self.versions.current().paths
        if not folders:
            raise FileNotFoundError(
                f"Nothing has been exported to {self.versions.data}."
            )
        return self.versions.locate(folders[0])

    def read(self) -> DataFrame:
        return read_csv(self._spark, self.folder(), DOWNLOAD_SCHEMA, line_end="\n")
