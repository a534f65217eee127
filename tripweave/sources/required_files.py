"""Required input files. Invalid ones raise an error, unlike invalid deliveries, which are reported and skipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripweave.errors import SourceError
from tripweave.schemas import Layout
from tripweave.sources import deliveries
from tripweave.sources.filesystem import Folder, escape_glob


def read_single_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the file at `path` as a single-row DataFrame."""
    if not Folder(spark, path).has(""):
        raise SourceError(f"The file {path} is missing")
    return deliveries.read_files(spark, escape_glob(path))


class RequiredFiles:
    """Files of any size or name that make up one dataset. `label` identifies them in error messages."""

    def __init__(self, files: DataFrame, layout: Layout, label: str):
        files = files.withColumns(
            {"delivery": lit(label), "file_name": lit(layout.file_name)}
        )
        self._files = deliveries.split_large_files(files, [layout])
        self._layout = layout
        self._subject = label
        self._entries = deliveries.build_file_catalogue(self._files, [layout])

    def fingerprint(self) -> str:
        return deliveries.fingerprint(self._entries).contents

    def load(self) -> DataFrame:
        """Validate the files and return their typed rows, each with its position in the source file."""
        layouts = [self._layout]
        if deliveries.filter_layout_files(self._entries, layouts).isEmpty():
            raise SourceError(f"The {self._subject} is missing or empty")
        for damaged_file in (
            deliveries.find_damaged_files(self._entries, layouts)
            .orderBy("file_path")
            .take(1)
        ):
            raise SourceError(
                f"The {self._subject} {damaged_file.file_path} is unusable: {damaged_file.reason}"
            )
        return deliveries.extract_dataset_rows(
            deliveries.decode(self._files, layouts), self._layout
        ).drop("file_path", "src_row")
