"""Default values shared by several queries."""

from datetime import date

AS_OF = date(2026, 6, 30)
BOUNDARY_FILE = "districts.geojson"
