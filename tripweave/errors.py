"""Exceptions raised by survey jobs."""


class SurveyError(Exception):
    """Base class for this package's exceptions."""


class SourceError(SurveyError):
    """A required file, sheet, column or stored table is missing or unreadable."""


class DataQualityError(SurveyError):
    """The data violates an enforced data quality rule."""


class SetupError(SurveyError):
    """The Spark session is missing required configuration."""
