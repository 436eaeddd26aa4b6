"""Parse the data section of LAS files into samples.

``files`` has one row per file: ``file_id``, ``well_id``, ``delivered_at`` and ``las_text``.
``lines`` has one row per data line: the first three of those, ``line_no`` and ``line``. It comes
from ``data_lines``, or from a folder through ``sources.las_folder``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    explode_outer,
    expr,
    format_string,
    get,
    lit,
    regexp_extract_all,
    size,
    when,
)

from sondeline.functions import las_text
from sondeline.functions.barrier import pushdown_barrier
from sondeline.schema import MEASUREMENT_COLUMNS

FILE_COLUMNS = ("file_id", "well_id", "delivered_at")

# Maximum number of consecutive lines per chunk. Each chunk is parsed in a single task.
_LINES_PER_CHUNK = 1024


def _split_into_chunks(
    files: DataFrame, lines: Column, keep_cols: Sequence[str]
) -> DataFrame:
    """Split the ``lines`` array into chunks and repartition them. Each file yields at least one."""
    chunks_sql = f"""
        transform(
            sequence(0, size(lines), {_LINES_PER_CHUNK}),
            above -> named_struct('above', above, 'run', slice(lines, above + 1, {_LINES_PER_CHUNK}))
        )
    """
    return (
        files.select(*keep_cols, lines.alias("lines"))
        .selectExpr(*keep_cols, f"inline({chunks_sql})")
        .repartition("file_id", "above")
    )


def _numbered(
    files: DataFrame, lines: Column, keep_cols: Sequence[str] = FILE_COLUMNS
) -> DataFrame:
    return (
        _split_into_chunks(files, lines, keep_cols)
        .selectExpr(*keep_cols, "above", "posexplode(run) AS (index, line)")
        .selectExpr(*keep_cols, "above + index + 1L AS line_no", "line")
    )


def data_lines(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each file into its data lines, numbered from 1 before validation."""
    return _numbered(
        files, las_text.data_lines(col("las_text")), [*FILE_COLUMNS, *extra_cols]
    )


def is_valid_sample() -> Column:
    """Check that ``line`` has every measurement and that all tokens, even extras, are numeric."""
    return las_text.is_numeric_line(col("line"), at_least=len(MEASUREMENT_COLUMNS))


def parse_samples(lines: DataFrame) -> DataFrame:
    """Parse each valid ``line`` into measurement columns by position, dropping invalid lines."""
    return extract_measures(lines.filter(is_valid_sample()))


def extract_measures(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with the measurement columns. Lines must already be validated."""
    other_cols = [name for name in lines.columns if name != "line"]
    measurements = [
        las_text.to_number(expr(f"get(tokens, {index})")).alias(name)
        for index, name in enumerate(MEASUREMENT_COLUMNS)
    ]
    tokens = pushdown_barrier(las_text.tokens(col("line")))
    return lines.withColumn("tokens", tokens).select(*other_cols, *measurements)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid data lines with their rejection reason and first non-numeric token."""
    bad_tokens = F.filter("tokens", lambda token: ~las_text.is_number(token))
    reason = when(size("tokens") < len(MEASUREMENT_COLUMNS), "too_short").otherwise(
        "not_numeric"
    )
    return (
        lines.filter(~is_valid_sample())
        .withColumn("tokens", las_text.tokens(col("line")))
        .select(
            "file_id",
            "line_no",
            reason.alias("reason"),
            size("tokens").alias("token_count"),
            get(bad_tokens, 0).alias("bad_token"),
            col("line").alias("line_text"),
        )
    )


def count_ingested_lines(files: DataFrame) -> DataFrame:
    """Count valid lines and rejections by reason for every file, including empty files."""
    text = col("las_text")
    token_count = array_size(las_text.tokens(col("line")))
    outcome = (
        when(is_valid_sample(), "samples")
        .when(token_count < len(MEASUREMENT_COLUMNS), "too_short")
        .when(token_count >= len(MEASUREMENT_COLUMNS), "not_numeric")
    )
    group_keys = ["file_id", "well_id", "has_marker"]
    flagged = files.withColumn("has_marker", las_text.has_data_marker(text))
    outcomes = ("samples", "too_short", "not_numeric")
    return (
        _split_into_chunks(flagged, las_text.data_lines(text), group_keys)
        .withColumn("line", explode_outer("run"))
        .withColumn("outcome", outcome)
        .groupBy(*group_keys)
        .agg(
            count("line").alias("data_lines"),
            *(expr(f"count_if(outcome = '{name}') AS {name}") for name in outcomes),
        )
    )


def is_wrapped() -> Column:
    """Check whether the header of ``las_text`` declares ``WRAP YES``."""
    header = las_text.header_text(col("las_text"))
    return header.rlike(rf"{las_text.LINE_START}WRAP[^:\r\n]*YES")


def reassemble_wrapped_lines(
    files: DataFrame, width: Column, *extra_cols: str
) -> DataFrame:
    """Reassemble the data of wrapped files into ``lines`` of ``width`` tokens each."""
    joined_text = array_join(las_text.data_lines(col("las_text")), " ")
    record_pattern = format_string(
        f"{las_text.TOKEN}(?:{las_text.WHITESPACE}{las_text.TOKEN}){{%d}}", width - 1
    )
    records = regexp_extract_all(joined_text, record_pattern, 0)
    return _numbered(files.filter(is_wrapped()), records, [*FILE_COLUMNS, *extra_cols])


def parse_wrapped_records(files: DataFrame) -> DataFrame:
    """Parse samples from files that declare ``WRAP YES``, whose records span several lines.

    Tokens are grouped into records of 14, regardless of line breaks. An incomplete last record is
    dropped, and a record with a non-numeric token leaves a gap in ``record_no``.
    """
    return parse_samples(
        reassemble_wrapped_lines(files, lit(len(MEASUREMENT_COLUMNS)))
    ).selectExpr("file_id", "line_no AS record_no", "well_id", *MEASUREMENT_COLUMNS)
