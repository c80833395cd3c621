"""Exceptions raised by marketlake jobs."""


class MarketLakeError(Exception):
    """Base class for marketlake exceptions."""


class SchemaVersionError(MarketLakeError):
    """The store has no schema version, or one that this library cannot work with."""


class BadInputError(MarketLakeError):
    """Input files are corrupt, and the job is in strict mode or has no valid input left."""


class BacklogError(MarketLakeError):
    """The tick backlog spans too many days; backfill the gap from historical files first."""
