"""Read and write folders of LAS files.

For a file dropped into a folder, the well id is the file name without its extension, and the
delivery time is the modification time. Spark chooses its own output file names, so the metadata of
those files is encoded in a partition folder: ``well=<id>`` or
``well=<id>@<delivery time>@<file id>``. An id too long for a folder name is replaced by its digest,
and the full id is stored in a comment line in the file.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from pathlib import Path
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    sha2,
    substring_index,
    timestamp_micros,
    translate,
    try_url_decode,
    unix_micros,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from sondeline.functions import las_text
from sondeline.functions.barrier import pushdown_barrier
from sondeline.operators.groups import lookup_join
from sondeline.operators.series import Series, depth_block, running_sum
from sondeline.operators.view import compute_logged_ranges
from sondeline.schema import CURVES, MEASUREMENT_COLUMNS, NULL_SENTINEL
from sondeline.session import parallelism, file_listing_settings, tuned
from sondeline.sources.files import Folder
from sondeline.workspace import materialize

# Units declared in exported headers. The velocity ratio and the flag are unitless.
UNITS = {
    "dgrc": "GAPI",
    "btcs": "US/F",
    "btcss": "US/F",
    "r15p": "OHMM",
    "r09p": "OHMM",
    "r39p": "OHMM",
    "r27p": "OHMM",
    "ewxt": "HR",
    "alcdlc": "G/CC",
    "tnps": "PU",
    "aldclc": "G/CC",
}

_HEADER = "\n".join(
    [
        "~Version information",
        "VERS. 2.0 : Format version",
        "WRAP. NO : One line per depth",
        "~Well information",
        "STRT.M %s : First depth",
        "STOP.M %s : Last depth",
        "STEP.M 0 : Spacing varies",
        f"NULL. {NULL_SENTINEL} : No reading",
        "WELL. %s : Well",
        "~Curve information",
        "DEPTH.M : Measured depth",
        *(f"{curve.upper()}.{UNITS.get(curve, '')} :" for curve in CURVES),
        "~ASCII",
    ]
)

_LABEL_PATTERN = r"/well=([^/@]*)(?:@(-?\d+)@(-?\d+))?/[^/]*\z"

# Partition label for an empty well id. No other id encodes to a single tilde.
_EMPTY_ID_LABEL = "~"

# Longer labels are replaced by two tildes and a digest. No other label has that prefix.
_MAX_LABEL_LENGTH = 160
_DIGEST_PREFIX = "~~"
_DIGEST_LABEL_LENGTH = len(_DIGEST_PREFIX) + 64

# Placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _encode_well_id(well_id: Column) -> Column:
    """URL-encode the id, with ``~`` in place of ``%``, so it is safe in any path or URI."""
    encoded = translate(replace(url_encode(well_id), lit("*"), lit("%2A")), "%", "~")
    return when(well_id == "", _EMPTY_ID_LABEL).otherwise(encoded)


def _partition_label(well_id: Column) -> Column:
    digest = concat(lit(_DIGEST_PREFIX), sha2(well_id, 256))
    return when(length(_encode_well_id(well_id)) > _MAX_LABEL_LENGTH, digest).otherwise(
        _encode_well_id(well_id)
    )


def _with_preamble(well_id: Column, text: Column) -> Column:
    """Prepend a well id comment or a blank line if the file needs one to round-trip."""
    name_line = format_string(
        "#%s %s\n", _partition_label(well_id), _encode_well_id(well_id)
    )
    preamble = (
        when(length(_encode_well_id(well_id)) > _MAX_LABEL_LENGTH, name_line)
        # The reader would treat a BOM at the very start of a file as an encoding signature.
        .when(text.startswith("\N{BYTE ORDER MARK}"), "\n").otherwise("")
    )
    return concat(preamble, text)


def _file_metadata_columns(
    path: Column, modified_at: Column, name_line: Column
) -> list[Column]:
    """Derive ``file_id``, ``well_id`` and ``delivered_at`` for the file at a URI."""
    label, micros, file_id = (
        regexp_extract(path, _LABEL_PATTERN, group) for group in (1, 2, 3)
    )
    label = coalesce(substring_index(name_line, " ", -1), label)
    stem = regexp_extract(path, r"/([^/]+?)(?:\.[^./]*)?(?:\.(?:gz|bz2|zst))?\z", 1)
    well_id = (
        when(label == "", url_decode(replace(stem, lit("+"), lit("%2B"))))
        .when(label == _EMPTY_ID_LABEL, "")
        .otherwise(coalesce(try_url_decode(translate(label, "~", "%")), label))
    )
    delivered_at = timestamp_micros(micros.try_cast("bigint"))
    return [
        coalesce(file_id.try_cast("bigint"), xxhash64(path)).alias("file_id"),
        well_id.alias("well_id"),
        coalesce(delivered_at, modified_at).alias("delivered_at"),
    ]


def _read_text_lines(reader, folder: str) -> DataFrame:
    return reader.text(folder, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "_metadata.file_modification_time AS modified_at",
        "value AS line",
    )


def read_text_stream(
    spark: SparkSession, folder: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream the lines of new files, for ``number_data_lines`` to process per micro-batch."""
    reader = spark.readStream
    if batch_limit is not None:
        reader = reader.option("maxFilesPerTrigger", batch_limit)
    # The default maxFileAge would skip a new file whose modification time is a week old.
    return _read_text_lines(reader.option("maxFileAge", "36500d"), folder)


def scan_settings(spark: SparkSession) -> dict[str, object]:
    """Return scan settings for many small text files and a few large ones, all costly to parse."""
    return {
        "spark.sql.files.maxPartitionBytes": "32m",
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.files.minPartitionNum": 2 * parallelism(spark),
        **file_listing_settings(spark),
    }


def read_data_lines(
    spark: SparkSession, folder: str, in_turn: bool = False
) -> DataFrame:
    """Read the data lines of all files under ``folder``, numbered by ``number_data_lines``."""
    with tuned(spark, scan_settings(spark)):
        return number_data_lines(_read_text_lines(spark.read, folder), in_turn)


def number_data_lines(raw_lines: DataFrame, in_turn: bool = False) -> DataFrame:
    """Extract each file's data lines and number them from 1, for ``operators.las_data``.

    ``in_turn`` adds ``turn``, a sequence number that increases across all files in delivery order.

    Files are read in splits, so no file has to fit in one task, and the lines of a split get
    consecutive ids. A split's line offset and its position relative to the ``~A`` line both come
    from one summary row per split. Only the summary rows are sorted, never the lines.
    """
    is_in_path = f"contains(path, rpad(substr(line, 2), {_DIGEST_LABEL_LENGTH}, '#'))"
    is_name_line = f"startswith(line, '#{_DIGEST_PREFIX}') AND {is_in_path}"
    lines = materialize(
        raw_lines.withColumn("line", pushdown_barrier(las_text.strip(col("line"))))
        .filter(f"line <> '' AND NOT startswith(line, '#') OR {is_name_line}")
        .withColumn("place", monotonically_increasing_id())
    )
    is_marker = col("line").startswith(las_text.DATA_MARKER)
    is_comment = col("line").startswith("#")
    file_window = Window.partitionBy("path")
    splits = (
        lines.groupBy("path", "split", "modified_at")
        .agg(
            count("*").alias("lines"),
            F.max("place").alias("last"),
            F.min(when(is_marker, col("place"))).alias("marker"),
            F.max(when(is_comment, col("line"))).alias("name_line"),
        )
        .withColumn(
            "shift", F.sum("lines").over(file_window.orderBy("split")) - col("last")
        )
        .withColumn(
            "header_lines", F.min(col("marker") + col("shift")).over(file_window)
        )
        .withColumn("name_line", F.max("name_line").over(file_window))
        .select(
            "path",
            "split",
            "lines",
            "last",
            expr("shift - coalesce(header_lines, int(name_line IS NOT NULL))").alias(
                "shift"
            ),
            *_file_metadata_columns(col("path"), col("modified_at"), col("name_line")),
        )
    )
    columns = ["file_id", "well_id", "delivered_at", "place + shift AS line_no", "line"]
    if in_turn:
        delivery_order = ["delivered_at", "file_id", "path", "split"]
        all_splits = materialize(splits.withColumn("folder", lit(0)))
        ordered_splits = Series.by_range(all_splits, ["folder"], delivery_order)
        splits = ordered_splits.scan(sent=running_sum("lines")).rows
        columns.append("sent - last + place AS turn")
    return (
        lookup_join(lines, splits, ["split", "path"])
        .selectExpr(*columns)
        .filter("line_no > 0")
    )


def write_las_files(files: DataFrame, folder: str, *partition_by: str) -> None:
    """Write each row's LAS text as a file, partitioned by the columns in ``partition_by``.

    ``folder`` must be new and accessible to all executors. On a mounted file system, tasks write
    the files directly, because Spark's writer can spawn several processes per file just to set
    permissions, and commits the files sequentially.
    """
    label = concat_ws(
        "@", _partition_label(col("well_id")), unix_micros("delivered_at"), "file_id"
    )
    text = _with_preamble(col("well_id"), col("las_text"))
    text_df = files.select(*partition_by, label.alias("well"), text.alias("las_text"))
    partition_cols = [*partition_by, "well"]
    scheme, _, path = Folder(files.sparkSession, folder).uri.partition(":")
    if scheme == "file":
        Path(path).mkdir(parents=True)
        contents = _repartition_by_file(text_df, partition_cols).selectExpr(
            *partition_cols, "binary(las_text)"
        )
        contents.foreachPartition(partial(_write_to_mounted_fs, path, partition_cols))
    else:
        _write_files(text_df, folder, partition_cols)


def export_logs(log: DataFrame, folder: str) -> None:
    """Export a clean log as one LAS 2.0 file per well. Numeric values round-trip exactly.

    Depth blocks are sorted and formatted in parallel, so the task that writes a well's file only
    concatenates them.
    """
    fields = ", ".join(
        f"coalesce(string({name}), '{NULL_SENTINEL}')" for name in MEASUREMENT_COLUMNS
    )
    lines = f"sort_array(collect_list(struct(depth, concat_ws(' ', {fields}) AS line))).line"
    blocks = (
        log.withColumn("block", depth_block())
        .repartition("block", "well_id")
        .groupBy("block", "well_id")
        .agg(array_join(expr(lines), "\n").alias("las_text"))
    )
    one_line_name = translate("well_id", "\r\n", "  ")
    header = format_string(_HEADER, "top_depth", "base_depth", one_line_name)
    header = _with_preamble(col("well_id"), header)
    headers = compute_logged_ranges(log).select("well_id", header.alias("las_text"))
    # The header's block is null, so it sorts first.
    text_df = blocks.unionByName(headers, allowMissingColumns=True)
    _write_files(
        text_df.withColumn("well", _partition_label(col("well_id"))),
        folder,
        ["well"],
        "block",
    )


def _repartition_by_file(
    text_df: DataFrame, partition_cols: list[str], *sort_cols: str
) -> DataFrame:
    # Opening files costs more than their size suggests, so spread the work across all cores.
    num_partitions = parallelism(text_df.sparkSession)
    sorted_df = text_df.repartition(num_partitions, "well").sortWithinPartitions(
        *partition_cols, *sort_cols
    )
    return sorted_df.select(*partition_cols, "las_text")


def _write_files(
    text_df: DataFrame, folder: str, partition_cols: list[str], *sort_cols: str
) -> None:
    _repartition_by_file(text_df, partition_cols, *sort_cols).write.partitionBy(
        *partition_cols
    ).text(folder)


def _write_to_mounted_fs(
    root: str, partition_cols: list[str], rows: Iterator[Row]
) -> None:
    """Write each file atomically in Spark's partition layout. Task retries are idempotent."""
    for partition_values, file_rows in groupby(rows, key=lambda row: row[:-1]):
        labels = (
            _NULL_PARTITION if value in (None, "") else quote(str(value), "@+ ")
            for value in partition_values
        )
        folder = Path(root, *map("{}={}".format, partition_cols, labels))
        folder.mkdir(parents=True, exist_ok=True)
        temp_path = folder / f"_draft_{uuid.uuid4().hex}"
        with temp_path.open("wb") as file:
            for *_, text in file_rows:
                file.writelines([text or b"", b"\n"])
        temp_path.replace(folder / "part-00000.txt")
