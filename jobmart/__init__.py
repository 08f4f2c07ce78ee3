"""A data mart over job scheduler logs, covering job durations and estimated completion times."""

__version__ = "0.1.0"
