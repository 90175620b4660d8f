"""Exceptions raised when a job's input cannot produce a reliable result."""


class CaseDataError(Exception):
    """Base class for input validation errors that fail a job."""


class MissingInputError(CaseDataError):
    """An input folder, or a file expected in it, is missing."""


class MissingColumnError(CaseDataError):
    """A file or table lacks a required column."""


class UnclosedQuoteError(CaseDataError):
    """An unclosed quote would cause the rest of a large file to be parsed as one field."""


class SettingsMismatchError(CaseDataError):
    """The refresh settings conflict with those used to compute the stored counts."""


class UnsafeOverwriteError(CaseDataError):
    """An output folder contains files other than previous output, so it must not be overwritten."""


class DuplicateCodeError(CaseDataError):
    """A dimension table contains a duplicate municipality code."""


class EmptyExtractError(CaseDataError):
    """No case matches the region, which usually means that the code format changed."""


class ReleaseValidationError(CaseDataError):
    """A folder's latest downloads failed release validation."""


class UnsettledFitError(CaseDataError):
    """A model fit did not converge: its likelihood was still increasing, so its parameters are unreliable."""


class NoMatureCasesError(CaseDataError):
    """No onset cohort is old enough to estimate the delay curve."""
