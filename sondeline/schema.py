"""Column definitions, schemas and domain constants for well log samples."""

from collections.abc import Iterable
from typing import NamedTuple

# The measurement columns of a sample, in LAS data line order.
MEASUREMENT_COLUMNS = (
    "depth",
    "dgrc",
    "btvpvs",
    "btcs",
    "btsflag",
    "btcss",
    "r15p",
    "r09p",
    "r39p",
    "r27p",
    "ewxt",
    "alcdlc",
    "tnps",
    "aldclc",
)
CURVES = MEASUREMENT_COLUMNS[1:]
DERIVED_COLUMNS = ("phi", "sw")
ENRICHED_COLUMNS = MEASUREMENT_COLUMNS + DERIVED_COLUMNS

# btsflag (sonic quality) is not plotted. It and ewxt (hours since drilling) aren't rock properties.
PLOTTED_CURVES = tuple(curve for curve in CURVES if curve != "btsflag")
SENSOR_CURVES = tuple(curve for curve in PLOTTED_CURVES if curve != "ewxt")

# The curves that distinguish rock types: gamma ray, sonic slowness, density and neutron porosity.
FEATURES = ("dgrc", "btcs", "alcdlc", "tnps")

# The value that a logging tool writes for a missing reading.
NULL_SENTINEL = -999.25

# Sentinels that some tools write instead. They are stored as values, since no header declares them.
NONSTANDARD_NULL_SENTINELS = (-999.0, -9999.0)

# Placeholder for a missing well, field or operator name.
UNKNOWN = "unknown"

# The unique key of a log row.
DEPTH_KEY = ("well_id", "depth")

# The topic that rigs publish their samples to.
DEFAULT_TOPIC = "well_logs"


class DepthWindow(NamedTuple):
    """An inclusive depth range in metres."""

    top: float
    base: float


# The depth range shown in the viewer.
VIEW_WINDOW = DepthWindow(7500.0, 11000.0)


def double_columns_ddl(columns: Iterable[str]) -> str:
    """Return a DDL string that declares each column as a double."""
    return ", ".join(f"{name} double" for name in columns)


SAMPLE_SCHEMA = f"well_id string, seq bigint, ingested_at timestamp, {double_columns_ddl(MEASUREMENT_COLUMNS)}"
MESSAGE_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, msg_time timestamp, "
    "msg_key binary, msg_value binary"
)
