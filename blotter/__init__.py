"""Ingest, clean, map and analyse geolocated incident reports with Spark."""

__version__ = "0.1.0"
