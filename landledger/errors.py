"""Exceptions that abort a job before it publishes any output."""


class LandLedgerError(Exception):
    """Base class for all exceptions explicitly raised by this library."""


class SettingError(LandLedgerError):
    """A required setting is missing or invalid."""


class MissingTableError(LandLedgerError):
    """A required warehouse table has not been loaded yet."""


class LoadRefusedError(LandLedgerError):
    """The input failed validation, so the stored tables were left unchanged."""


class ConflictError(LandLedgerError):
    """A concurrent job modified data this job had read. Nothing was committed; it is safe to retry."""
