"""Read the zone registry, published yearly by the statistics office as a workbook or a UTF-8 CSV of its sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, decode, encode, expr

from tripweave.errors import SourceError
from tripweave.functions.columns import fill_null
from tripweave.schemas import ZONE_REGISTRY, ZONE_REGISTRY_CSV, Layout
from tripweave.sources import deliveries
from tripweave.sources.filesystem import Folder, escape_glob
from tripweave.sources.required_files import RequiredFiles
from tripweave.sources.tables import has_table, read_table

_STRIP_BOM_SQL = "substring(file_bytes, if(startswith(file_bytes, X'EFBBBF'), 4, 1))"


class Registry(RequiredFiles):
    """Source files for one edition of the zone registry."""

    def __init__(self, files: DataFrame, layout: Layout):
        super().__init__(
            files.withColumn("file_bytes", expr(_STRIP_BOM_SQL)),
            layout,
            "zone registry",
        )

    @classmethod
    def find(cls, spark: SparkSession, folder: str, edition: int) -> "Registry":
        """Locate an edition in the `zone_files` table if it exists, or else in the `codes_<edition>` subfolder.

        In the subfolder, a workbook takes precedence over a CSV file.
        """
        if has_table(spark, folder, "zone_files"):
            return cls(
                read_table(spark, folder, "zone_files").filter(
                    col("edition") == edition
                ),
                ZONE_REGISTRY,
            )
        for layout in (ZONE_REGISTRY, ZONE_REGISTRY_CSV):
            pattern = f"codes_{edition}/{layout.file_name}"
            if Folder(spark, folder).last_match(pattern):
                return cls(
                    deliveries.read_files(spark, f"{escape_glob(folder)}/{pattern}"),
                    layout,
                )
        raise SourceError(
            f"The zone registry is missing: {folder} has neither zone_files.parquet nor codes_{edition}"
        )

    def zones(self) -> DataFrame:
        """Return the registry rows with the `raw_zones` schema. Empty codes in a CSV file become empty strings."""
        df, types = self.load(), self._layout.types
        if not self._layout.sheet:
            # CSV fields are read as Latin-1, which maps bytes to characters one to one, so re-encoding is lossless.
            decoded = {
                name: decode(encode(name, "ISO-8859-1"), "UTF-8")
                for name in types
                if types[name] == "string"
            }
            df = df.withColumns(
                {name: fill_null(column, "") for name, column in decoded.items()}
            )
        return df.select(*types)
