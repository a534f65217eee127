"""Configuration shared by all jobs."""

from dataclasses import dataclass

from tripweave.codebooks import SURVEYED_REGION
from tripweave.schemas import WORKBOOK_NAME


@dataclass(frozen=True)
class Settings:
    """Job settings for the study area, inputs, outputs, validation and sampling.

    Attributes:
        regions: Regions of the study area; empty disables the filter.
        departments: Departments of the study area; empty disables the filter.
        edition: Year of the zone registry workbook.
        workbook_name: File name of the 2018 workbook delivered by field offices.
        output_dir: Folder for output tables. If unset, each call uses a new folder under
            the session's checkpoint folder.
        strict: Fail on rejected rows and failed checks instead of reporting them and continuing.
        sampling_rate: Fraction of households included in a sample or synthetic population.
        seed: Random seed for sampling, resampling and clustering.
    """

    regions: tuple[int, ...] = (SURVEYED_REGION,)
    departments: tuple[str, ...] = ()
    edition: int = 2017
    workbook_name: str = WORKBOOK_NAME
    output_dir: str | None = None
    strict: bool = False
    sampling_rate: float = 0.001
    seed: int = 1234


DEFAULT_SETTINGS = Settings()
