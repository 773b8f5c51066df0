"""Reliability and risk analysis of timestamped success/failure logs on Spark."""

__version__ = "0.1.0"
