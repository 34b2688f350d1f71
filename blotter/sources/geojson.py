"""Read GeoJSON boundary files and write GeoJSON map layers."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import geometry
from blotter.functions.once import with_columns_evaluated_once
from blotter.functions.parsing import parse_json
from blotter.sources.files import Folder
from blotter.sources.published import Output, Version

LAYER_FILE = "layer.geojson"
PARTS_FOLDER = "parts"

_HEAD = '{"type":"FeatureCollection","features":['
_TAIL = "]}"

# Common aliases of the two supported coordinate reference systems: short codes, URNs and URLs.
_CRS_PREFIX_PATTERN = (
    r"(?i)^(?:urn:(?:x-)?ogc:def:crs:|https?://www\.opengis\.net/def/crs/)?"
)
_CRS_VERSION_PATTERN = r"[:/](?:[\d.]*[:/])?"
_CRS_ALIASES = {
    geometry.WGS84: rf"{_CRS_PREFIX_PATTERN}(?:EPSG{_CRS_VERSION_PATTERN}4326|(?:OGC{_CRS_VERSION_PATTERN})?CRS:?84|WGS ?84)$",
    geometry.WEB_MERCATOR: rf"{_CRS_PREFIX_PATTERN}EPSG{_CRS_VERSION_PATTERN}(?:3857|900913)$",
}

# Mappings from feature property names to zone table column names.
TEXT_PROPERTIES = {
    "NEIGHBO": "neighbo",
    "CRA_NAM": "cra_nam",
    "STATEFP": "statefp",
    "COUNTYF": "countyf",
    "TRACTCE": "tractce",
    "AFFGEOI": "affgeoi",
    "GEOID": "geoid",
    "NAME": "tract_name",
    "LSAD": "lsad",
}
NUMBER_PROPERTIES = {
    "ALAND": "aland",
    "AWATER": "awater",
    "rowID": "row_no",
    "PUMA5CE": "puma5ce",
}

_COLLECTION_SCHEMA = """struct<
    type: string,
    crs: string,
    features: array<struct<properties: map<string, string>, geometry: string>>>"""


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file at `path` as a single row with `file_name` and `body` columns."""
    files = spark.read.text(path, wholetext=True)
    return files.selectExpr("_metadata.file_name AS file_name", "value AS body")


def parse_files(files: DataFrame, crs_aliases: bool = False) -> DataFrame:
    """Parse each file into `features` and `srid`, with a `rejection` reason if it is invalid.

    The CRS name must have the form `EPSG:4326` unless `crs_aliases` is enabled.
    """
    collection = parse_json(F.col("body"), _COLLECTION_SCHEMA)
    parsed = with_columns_evaluated_once(files, {"content": collection}).select(
        "file_name", "content.*"
    )
    crs_name = F.get_json_object("crs", "$.properties.name")
    srid = F.when(F.col("crs").isNull(), geometry.WGS84)
    for supported_srid in (geometry.WGS84, geometry.WEB_MERCATOR):
        is_alias = crs_name.rlike(_CRS_ALIASES[supported_srid]) & F.lit(crs_aliases)
        srid = srid.when(
            (crs_name == geometry.crs_name(supported_srid)) | is_alias, supported_srid
        )
    return parsed.withColumn("srid", srid).selectExpr(
        "file_name",
        "features",
        "srid",
        """CASE
            WHEN type IS DISTINCT FROM 'FeatureCollection' THEN 'not_a_feature_collection'
            WHEN features IS NULL OR size(features) = 0 THEN 'no_features'
            WHEN srid IS NULL THEN 'unknown_crs'
        END AS rejection""",
    )


def extract_zones(parsed: DataFrame) -> DataFrame:
    """Explode the valid files from `parse_files` into one zone per feature, reprojected to WGS84.

    `zone_id` is the feature's index in its file. `properties` retains every property as a string,
    including those with no column. Geometries other than polygons and multipolygons become null.
    """
    features = parsed.filter("rejection IS NULL").select(
        "file_name", "srid", F.posexplode("features").alias("place", "feature")
    )
    geometry_json = F.col("feature.geometry")
    shape = geometry.parse_geojson_shape(
        geometry_json, geometry.parse_geojson_header(geometry_json)["type"]
    )
    # Each file is a single row, so repartition to avoid parsing all of its features in one task.
    shapes = with_columns_evaluated_once(
        features.repartition("file_name", "place"), {"shape": shape}
    )
    reprojected = F.when(
        geometry.has_valid_nesting("shape"),
        geometry.shape_to_degrees("shape", F.col("srid")),
    )
    return shapes.withColumn("shape", reprojected).select(
        "file_name",
        F.expr("bigint(place) AS zone_id"),
        *(
            F.expr(f"feature.properties['{p}'] AS {name}")
            for p, name in TEXT_PROPERTIES.items()
        ),
        *(
            F.expr(
                f"try_cast(try_cast(feature.properties['{p}'] AS decimal(38)) AS bigint) {name}"
            )
            for p, name in NUMBER_PROPERTIES.items()
        ),
        "feature.properties",
        geometry.to_geojson_geometry(F.col("shape")).alias("geometry"),
        F.lit(geometry.WGS84).alias("srid"),
    )


def stage_feature_collection(
    layer: DataFrame, output: Output, single_file: bool = True
) -> Version:
    """Stage a layer with `write_parts`, followed by `merge_parts` if `single_file` is set."""
    version = output.stage(lambda path: write_parts(layer, path))
    if single_file:
        merge_parts(layer.sparkSession, version.path)
    return version


def write_parts(layer: DataFrame, path: str) -> None:
    """Write each partition as a complete FeatureCollection in `PARTS_FOLDER`.

    All columns except `geometry` become properties. An empty layer produces a single part file
    with no features.
    """
    if layer.isEmpty():
        empty_collection = f"{_HEAD}\n{_TAIL}\n"
        Folder(layer.sparkSession, path).write_text(
            f"{PARTS_FOLDER}/part-00000.txt", empty_collection
        )
        return

    # Nested so that it is pickled by value and executors do not need the package installed.
    def wrap_in_collection(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"line": [_HEAD]})
        for i, batch in enumerate(filter(len, batches)):
            first, *rest = batch[0].to_pylist()
            lines = [f",{first}" if i else first, *(f",{line}" for line in rest)]
            yield pa.record_batch({"line": lines})
        yield pa.record_batch({"line": [_TAIL]})

    properties = F.struct(*(name for name in layer.columns if name != "geometry"))
    feature = F.struct(
        F.lit("Feature").alias("type"), properties.alias("properties"), "geometry"
    )
    features = layer.select(
        F.to_json(feature, {"ignoreNullFields": False}).alias("feature")
    )
    # A session-level maxRecordsPerFile limit would split a collection across files.
    writer = features.mapInArrow(wrap_in_collection, "line string").write.option(
        "maxRecordsPerFile", 0
    )
    writer.text(f"{path}/{PARTS_FOLDER}", compression="none")


def merge_parts(spark: SparkSession, path: str) -> None:
    """Merge the part files from `write_parts` into `LAYER_FILE`, streaming them sequentially."""
    folder = Folder(spark, path)
    parts = folder.find(f"{PARTS_FOLDER}/part-*")
    folder.join_files(LAYER_FILE, f"{_HEAD}\n", parts, f"{_TAIL}\n", separator=",")
