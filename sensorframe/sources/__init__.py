"""Readers for the raw reading export, instrument log, pollutant dimension and job lists."""

from sensorframe.sources.tables import (
    ANOMALY_JOBS,
    FORECAST_JOBS,
    INSTRUMENT_LOG,
    POLLUTANTS,
    READINGS,
    read_table,
)
from sensorframe.sources.scan import scan_instrument_log, scan_jobs, scan_pollutants, scan_readings

__all__ = [
    "ANOMALY_JOBS",
    "FORECAST_JOBS",
    "INSTRUMENT_LOG",
    "POLLUTANTS",
    "READINGS",
    "read_table",
    "scan_instrument_log",
    "scan_jobs",
    "scan_pollutants",
    "scan_readings",
]
