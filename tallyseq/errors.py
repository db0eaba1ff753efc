"""Data-related exceptions raised by jobs."""


class SchemaError(ValueError):
    """A required input column is missing or has an incompatible type."""


class DataQualityError(RuntimeError):
    """A table failed a data quality check required for downstream use."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the output directory while this job was running."""


class ConvergenceError(RuntimeError):
    """An iterative fit did not converge within the iteration limit."""
