"""Parse and audit LAS headers, and load samples using the layout they declare."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    expr,
    get,
    lit,
    lower,
    max_by,
    min_by,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substring,
    substring_index,
    transform,
    upper,
    when,
)

from sondeline.functions import las_text
from sondeline.functions.barrier import pushdown_barrier
from sondeline.functions.las_text import strip
from sondeline.operators.las_data import (
    data_lines,
    is_wrapped,
    reassemble_wrapped_lines,
)
from sondeline.operators.view import filter_valid_depths
from sondeline.schema import MEASUREMENT_COLUMNS, NULL_SENTINEL

# Version, well, curve and parameter sections hold items. Other sections are free text.
ITEM_SECTIONS = ("V", "W", "C", "P")

# MNEMONIC.UNIT VALUE : DESCRIPTION, split at the first dot and the last colon.
_ITEM_PATTERN = r"(?Us)\A([^.]*+)\.(\S*)(.*):([^:]*+)\z"

_NULL_ITEM_PATTERN = rf"{las_text.LINE_START}(?i:NULL){las_text.INDENT}(?:\.(?:([^:\r\n]*+):)?|(?![^\r\n]))"


def _header_text() -> Column:
    return las_text.header_text(col("las_text"))


def parse_header_items(files: DataFrame) -> DataFrame:
    """Extract each header item's line number, section, mnemonic, unit, value and description."""

    def parse_section_start(line: Column, index: Column) -> Column:
        section = struct(
            index.alias("index"), upper(substring(line, 2, 1)).alias("name")
        )
        return when(line.startswith("~"), section)

    def extract_field(group_index: int) -> Column:
        return strip(regexp_extract("line", _ITEM_PATTERN, group_index))

    section_name = (
        "try_element_at(filter(openers, opener -> opener.index < index), -1).name"
    )
    return (
        files.select("file_id", las_text.all_lines(_header_text()).alias("lines"))
        .withColumn("openers", array_compact(transform("lines", parse_section_start)))
        .select("file_id", "openers", posexplode_outer("lines").alias("index", "line"))
        .withColumn("section_name", expr(section_name))
        .filter(
            col("line").rlike(_ITEM_PATTERN) & ~substring("line", 1, 1).isin("~", "#")
        )
        .filter(col("section_name").isin(*ITEM_SECTIONS))
        .select(
            "file_id",
            expr("index + 1L").alias("line_no"),
            "section_name",
            upper(extract_field(1)).alias("mnemonic"),
            extract_field(2).alias("unit"),
            extract_field(3).alias("item_value"),
            extract_field(4).alias("descr"),
        )
    )


def declared_curves() -> Column:
    """Return the lower-cased names from the first curve section of ``las_text``, in order."""

    def parse_curve_name(line: Column) -> Column:
        return regexp_replace(
            lower(strip(substring_index(line, ".", 1))), "^dept$", "depth"
        )

    section = las_text.text_before(las_text.text_after(_header_text(), "~C"), "~")
    return transform(las_text.content_lines(section), parse_curve_name)


def declared_null() -> Column:
    """Return the null sentinel from the header of ``las_text``, defaulting to ``NULL_SENTINEL``."""
    value = strip(regexp_extract(_header_text(), _NULL_ITEM_PATTERN, 1))
    return coalesce(las_text.number_or_null(value), lit(NULL_SENTINEL))


def audit_curve_order(files: DataFrame) -> DataFrame:
    """Compare each file's declared curves with the fixed order that positional loading assumes."""
    mismatched_positions = (
        f"filter(sequence(1, {len(MEASUREMENT_COLUMNS)}), "
        f"place -> NOT get(names, place - 1) <=> array{MEASUREMENT_COLUMNS}[place - 1])"
    )
    status = (
        when(size("names") == 0, "undeclared")
        .when(size("places") > 0, "mismatch")
        .otherwise("ok")
    )
    return (
        files.withColumn("names", declared_curves())
        .withColumn("places", expr(mismatched_positions))
        .select(
            "file_id",
            "well_id",
            size("names").alias("declared"),
            size("places").alias("misplaced"),
            get("places", 0).alias("first_misplaced"),
            status.alias("status"),
        )
    )


def load_by_header(files: DataFrame) -> DataFrame:
    """Load samples by declared curve name, converting the declared null sentinel to null.

    A line is valid if it has exactly one number per declared curve. Undeclared curves are null.
    """
    indexes_sql = f"transform(array{MEASUREMENT_COLUMNS}, name -> int(array_position(names, name)) - 1)"
    layouts = files.withColumn("names", declared_curves()).withColumns(
        {
            "width": size("names"),
            "indexes": expr(indexes_sql),
            "null_value": declared_null(),
        }
    )
    line = col("line")
    return (
        data_lines(layouts, "width", "indexes", "null_value")
        .filter(las_text.is_numeric_line(line))
        .withColumn(
            "values",
            pushdown_barrier(transform(las_text.tokens(line), las_text.to_number)),
        )
        .filter("size(values) = width")
        .selectExpr(
            "file_id",
            "line_no",
            "well_id",
            *(
                f"nullif(get(values, indexes[{i}]), null_value) AS {name}"
                for i, name in enumerate(MEASUREMENT_COLUMNS)
            ),
        )
    )


def parse_record_depths(files: DataFrame) -> DataFrame:
    """Parse valid record depths using each file's layout, keyed by ``file_id`` and ``line_no``.

    A record is one line, or one token per curve in a wrapped file. If it has one number per
    declared curve, ``depth`` is looked up by name. Otherwise it must be valid for positional
    loading.
    """
    layouts = files.withColumn("names", declared_curves()).withColumns(
        {
            "width": expr(
                f"IF(size(names) = 0, {len(MEASUREMENT_COLUMNS)}, size(names))"
            ),
            "depth_index": expr("int(greatest(array_position(names, 'depth') - 1, 0))"),
            "null_value": declared_null(),
        }
    )
    layout_cols = ("width", "depth_index", "null_value")
    records = data_lines(layouts.filter(~is_wrapped()), *layout_cols).unionByName(
        reassemble_wrapped_lines(layouts, col("width"), *layout_cols)
    )
    depth_token = expr("tokens[IF(size(tokens) = width, depth_index, 0)]")
    return filter_valid_depths(
        records.filter(las_text.is_numeric_line(col("line")))
        .withColumn("tokens", pushdown_barrier(las_text.tokens(col("line"))))
        .filter(f"size(tokens) = width OR size(tokens) >= {len(MEASUREMENT_COLUMNS)}")
        .withColumn("depth", pushdown_barrier(las_text.to_number(depth_token)))
        .filter("depth <> null_value")
        .select("file_id", "line_no", "depth")
    )


def audit_headers(files: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Validate each header's declared well, start depth and stop depth against the file.

    This detects deliveries that were assigned to the wrong well or truncated in transit. If an
    item is repeated, its first occurrence is used. Depths come from ``parse_record_depths``.
    """
    first_value_sql = (
        "min_by(item_value, line_no) FILTER (WHERE mnemonic = '{}')".format
    )
    declared = (
        parse_header_items(files)
        .groupBy("file_id")
        .agg(
            expr(first_value_sql("WELL")).alias("declared_well"),
            las_text.number_or_null(expr(first_value_sql("STRT"))).alias(
                "declared_start"
            ),
            las_text.number_or_null(expr(first_value_sql("STOP"))).alias(
                "declared_stop"
            ),
        )
    )
    actual = (
        parse_record_depths(files)
        .groupBy("file_id")
        .agg(
            min_by("depth", "line_no").alias("first_depth"),
            max_by("depth", "line_no").alias("last_depth"),
        )
    )
    depth_error = expr(
        "greatest(abs(first_depth - declared_start), abs(last_depth - declared_stop))"
    )
    status = (
        when(col("declared_well") != col("well_id"), "other_well")
        .when(col("first_depth").isNull(), "no_samples")
        .when(depth_error.isNull(), "undeclared")
        .when(depth_error > tolerance, "range_mismatch")
        .otherwise("ok")
    )
    return (
        files.select("file_id", "well_id")
        .join(declared, "file_id", "left")
        .join(actual, "file_id", "left")
        .withColumn("status", status)
    )
