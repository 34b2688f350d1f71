"""Readers and writers for tables, pages, CSV, GeoJSON and databases."""
