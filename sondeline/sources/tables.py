"""The input tables of a data folder, each stored as ``<name>.parquet`` (a file or a folder)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sondeline.schema import MESSAGE_SCHEMA, SAMPLE_SCHEMA

TABLE_SCHEMAS = {
    "log_samples": SAMPLE_SCHEMA,
    "log_messages": MESSAGE_SCHEMA,
    "las_files": (
        "file_id bigint, well_id string, file_name string, delivered_at timestamp, las_text string"
    ),
    "page_requests": "request_id bigint, well_id string, requested_at timestamp, last_depth double",
    "wells": (
        "well_id string, field_name string, operator_name string, east_m double, north_m double"
    ),
    "formation_tops": (
        "pick_id bigint, well_id string, formation string, top_depth double, picked_at timestamp"
    ),
    "core_plugs": (
        "plug_id bigint, well_id string, plug_depth double, lithology string, core_porosity double"
    ),
    "well_paths": (
        "station_id bigint, well_id string, measured_depth double, inclination double, "
        "azimuth double, surveyed_at timestamp"
    ),
    "curve_catalog": (
        "curve string, descr string, unit string, track_no bigint, track_slot int, "
        "line_style string, overlay_scale string, overlay_lo double, overlay_hi double"
    ),
    "track_axes": "track_no bigint, axis_scale string, axis_lo double, axis_hi double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    struct_type = StructType.fromDDL(schema)
    return (
        spark.range(1)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )
