"""Exceptions that abort a job."""


class JobError(RuntimeError):
    """A job failed because of a data problem. Tables it had not finished writing are left unchanged."""


class MissingColumnsError(JobError):
    """An input is missing a required column."""


class NoDataIngestedError(JobError):
    """Ingestion fetched or verified no data, or a required snapshot store has not been initialized."""


class UnusableFeedError(JobError):
    """A feed has no snapshot to clean, and the caller chose to fail on unusable feeds."""


class RowCountMismatchError(JobError):
    """A job's output row count does not reconcile with its input row count."""


class MissingModelError(JobError):
    """Scoring was requested before a model was saved."""
