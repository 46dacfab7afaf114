"""Kerbsight: street-parking occupancy forecasts on Apache Spark."""

__version__ = "0.1.0"
