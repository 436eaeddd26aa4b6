"""Queries that load, validate and write LAS files."""

from pyspark.sql import DataFrame, SparkSession

from sondeline.jobs.maintenance import MergedLog
from sondeline.jobs.publish import (
    publish_las_folder,
    read_published_samples,
    run_all_stages,
)
from sondeline.jobs.quarantine import quarantine_lines
from sondeline.operators import las_data, las_deliveries, las_headers
from sondeline.plans import inputs
from sondeline.plans.shared_sql import (
    AS_FLOAT32,
    MEASURE_LIST,
    WHITESPACE_CHARS,
    WITH_LAS,
    WITH_LOG,
    clean_log_sql,
    expand_template,
    is_number_sql,
    is_present_sql,
    statistics_sql,
    trim_sql,
)
from sondeline.schema import CURVES, MEASUREMENT_COLUMNS
from sondeline.sources.las_folder import export_logs, read_data_lines, write_las_files
from sondeline.sources.topic import FolderTopic
from sondeline.streaming.consumer import ENRICHED_TABLE, RAW_TABLE
from sondeline.workspace import create_scratch_folder, scratch_table_name

_LATEST_DELIVERY_ORDER = "delivered_at DESC, file_id DESC, line_no DESC"
_FLOAT32_SAMPLES_SQL = f"(SELECT * REPLACE ({expand_template(AS_FLOAT32, MEASUREMENT_COLUMNS)}) FROM file_samples)"


def _load_file_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return las_data.parse_samples(
        las_data.data_lines(inputs.las_files(spark, data_dir))
    )


def las_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the LAS archive to a folder, publish its samples as messages, and read them back."""
    scratch_dir = create_scratch_folder(spark, "las_to_topic")
    write_las_files(inputs.las_files(spark, data_dir), f"{scratch_dir}/las")
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    publish_las_folder(spark, f"{scratch_dir}/las", topic)
    return read_published_samples(topic)


PUBLISHED_SAMPLES_SQL = f"{WITH_LAS} SELECT * EXCLUDE (delivered_at) FROM file_samples"


def las_to_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from LAS files through messages and daily tables to view statistics."""
    scratch_dir = create_scratch_folder(spark, "las_to_statistics")
    write_las_files(inputs.las_files(spark, data_dir), f"{scratch_dir}/las")
    raw_table = scratch_table_name(RAW_TABLE)
    enriched_table = scratch_table_name(ENRICHED_TABLE)
    return run_all_stages(
        spark, f"{scratch_dir}/las", scratch_dir, raw_table, enriched_table
    )


FILE_STATISTICS_SQL = f"""
    {WITH_LAS},
    log AS ({clean_log_sql(_FLOAT32_SAMPLES_SQL, _LATEST_DELIVERY_ORDER)}),
    view_rows AS (FROM log WHERE depth BETWEEN 7500 AND 11000)
    {statistics_sql("view_rows")}
"""


def las_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, loaded and rejected data lines per LAS file, with rejections split by reason."""
    return las_data.count_ingested_lines(inputs.las_files(spark, data_dir))


INGEST_COUNTS_SQL = f"""
    {WITH_LAS}
    SELECT file_id, las_files.well_id,
           file_id IN (SELECT file_id FROM file_lines WHERE marker IS NOT NULL) AS has_marker,
           count(line) AS data_lines,
           count(*) FILTER (len(tokens) >= 14 AND bad_token IS NULL) AS samples,
           count(*) FILTER (len(tokens) < 14) AS too_short,
           count(*) FILTER (len(tokens) >= 14 AND bad_token IS NOT NULL) AS not_numeric
    FROM las_files LEFT JOIN data_lines USING (file_id) GROUP BY file_id, las_files.well_id
"""


def las_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected LAS data lines with their file ID, line number and rejection reason."""
    lines = las_data.data_lines(inputs.las_files(spark, data_dir))
    return quarantine_lines(
        lines, f"{create_scratch_folder(spark, 'rejected_lines')}/quarantine"
    )


REJECTED_LINES_SQL = f"""
    {WITH_LAS}
    SELECT file_id, line_no, if(len(tokens) < 14, 'too_short', 'not_numeric') AS reason,
           len(tokens)::INT AS token_count, bad_token, line AS line_text
    FROM data_lines WHERE len(tokens) < 14 OR bad_token IS NOT NULL
"""


def las_header_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each LAS header item into its mnemonic, unit, value and description."""
    return las_headers.parse_header_items(inputs.las_files(spark, data_dir))


HEADER_ITEMS_SQL = f"""
    {WITH_LAS},
    cut AS (
        SELECT *, last(if(line[1] = '~', upper(line[2]), NULL) IGNORE NULLS)
                      OVER (PARTITION BY file_id ORDER BY place) AS section_name,
               instr(line, '.') AS dot, length(line) + 1 - instr(reverse(line), ':') AS colon,
               line[dot + 1 : colon - 1] AS middle, regexp_extract(middle, '^[^{WHITESPACE_CHARS}]*') AS unit
        FROM header_lines)
    SELECT file_id, place AS line_no, section_name,
           upper({trim_sql("left(line, dot - 1)")}) AS mnemonic, unit,
           {trim_sql("middle[length(unit) + 1 :]")} AS item_value,
           {trim_sql("line[colon + 1 :]")} AS descr
    FROM cut WHERE section_name IN ('V', 'W', 'C', 'P') AND line[1] <> '~' AND line LIKE '%.%:%'
"""


def las_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each LAS header's well and depth range against the data to find misfiled or truncated files."""
    return las_headers.audit_headers(inputs.las_files(spark, data_dir))


_ITEM_NAME_SQL = f"""lower({trim_sql("split_part(line, '.', 1)")})"""

_DECLARED_NAMES_CTE = f"""
    sections AS (
        SELECT *, max(place) FILTER (line[1] = '~')
                      OVER (PARTITION BY file_id ORDER BY place) AS opened,
               min(place) FILTER (starts_with(line, '~C')) OVER (PARTITION BY file_id) AS title
        FROM header_lines),
    declared AS (
        SELECT file_id,
               list(if({_ITEM_NAME_SQL} = 'dept', 'depth', {_ITEM_NAME_SQL}) ORDER BY place) AS names
        FROM sections WHERE opened = title AND place > title GROUP BY file_id)
"""

_NULL_TEXT_SQL = trim_sql(
    "regexp_extract(arg_min(line, place), '^[^.]*[.]([^:]*):', 1)"
)

_DECLARED_NULLS_CTE = f"""
    null_items AS (
        SELECT file_id, {_NULL_TEXT_SQL} AS text,
               if({is_number_sql("text")}, try_cast(text AS DOUBLE), NULL) AS declared_null
        FROM header_lines WHERE {_ITEM_NAME_SQL} = 'null' GROUP BY file_id)
"""

_WRAPPED_FILE_IDS_SQL = (
    "SELECT file_id FROM header_lines WHERE split_part(line, ':', 1) LIKE 'WRAP%YES%'"
)

HEADER_AUDIT_SQL = f"""
    {WITH_LAS}, {_DECLARED_NAMES_CTE}, {_DECLARED_NULLS_CTE},
    layouts AS (
        SELECT file_id, coalesce(len(names), 14) AS width, declared_null,
               coalesce(list_position(names, 'depth'), 1) AS depth_place
        FROM las_files LEFT JOIN declared USING (file_id) LEFT JOIN null_items USING (file_id)),
    run_on AS (
        SELECT file_id, width, flatten(list(tokens ORDER BY line_no)) AS tokens
        FROM data_lines JOIN layouts USING (file_id) WHERE file_id IN ({_WRAPPED_FILE_IDS_SQL}) GROUP BY ALL),
    records AS (
        SELECT file_id, line_no, tokens FROM data_lines WHERE file_id NOT IN ({_WRAPPED_FILE_IDS_SQL})
        UNION ALL
        SELECT file_id, n, tokens[width * (n - 1) + 1 : width * n]
        FROM run_on, generate_series(1, len(tokens) // width) numbers(n)),
    depths AS (
        SELECT *, try_cast(tokens[if(len(tokens) = width, depth_place, 1)] AS DOUBLE) AS depth
        FROM records JOIN layouts USING (file_id)
        WHERE (len(tokens) = width OR len(tokens) >= 14) AND depth IS DISTINCT FROM declared_null
          AND list_bool_and([{is_number_sql("token")} FOR token IN tokens])),
    items AS (
        SELECT *, if({is_number_sql("item_value")}, try_cast(item_value AS DOUBLE), NULL) AS number
        FROM ({HEADER_ITEMS_SQL})
        QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id, mnemonic)),
    stated AS (
        SELECT file_id, max(item_value) FILTER (mnemonic = 'WELL') AS declared_well,
               max(number) FILTER (mnemonic = 'STRT') AS declared_start,
               max(number) FILTER (mnemonic = 'STOP') AS declared_stop
        FROM items GROUP BY ALL),
    found AS (
        SELECT file_id, first(depth ORDER BY line_no) AS first_depth,
               last(depth ORDER BY line_no) AS last_depth
        FROM depths WHERE {is_present_sql("depth")} GROUP BY ALL)
    SELECT file_id, well_id, declared_well, declared_start, declared_stop, first_depth, last_depth,
           CASE WHEN declared_well <> well_id THEN 'other_well'
                WHEN first_depth IS NULL THEN 'no_samples'
                WHEN declared_start IS NULL AND declared_stop IS NULL THEN 'undeclared'
                WHEN abs(first_depth - declared_start) > 0.01
                  OR abs(last_depth - declared_stop) > 0.01 THEN 'range_mismatch'
                ELSE 'ok' END AS status
    FROM las_files LEFT JOIN stated USING (file_id) LEFT JOIN found USING (file_id)
"""


def las_curve_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag LAS files that declare an unexpected curve order and would load into the wrong columns."""
    return las_headers.audit_curve_order(inputs.las_files(spark, data_dir))


CURVE_ORDER_AUDIT_SQL = f"""
    {WITH_LAS}, {_DECLARED_NAMES_CTE},
    compared AS (
        SELECT file_id, well_id, coalesce(len(names), 0)::INT AS declared,
               [i FOR i IN range(1, 15) IF names[i] IS DISTINCT FROM {list(MEASUREMENT_COLUMNS)}[i]] AS wrong
        FROM las_files LEFT JOIN declared USING (file_id))
    SELECT file_id, well_id, declared, len(wrong)::INT AS misplaced,
           wrong[1]::INT AS first_misplaced,
           CASE WHEN declared = 0 THEN 'undeclared' WHEN misplaced > 0 THEN 'mismatch' ELSE 'ok' END
               AS status
    FROM compared
"""


def las_load_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load LAS files using their declared curve names and null value, regardless of column order."""
    return las_headers.load_by_header(inputs.las_files(spark, data_dir))


_MEASURE_BY_NAME_SQL = (
    "nullif(try_cast(tokens[list_position(names, '{c}')] AS DOUBLE), null_value) AS {c}"
)

SAMPLES_BY_HEADER_SQL = f"""
    {WITH_LAS}, {_DECLARED_NAMES_CTE}, {_DECLARED_NULLS_CTE},
    layouts AS (
        SELECT file_id, names, coalesce(declared_null, -999.25) AS null_value
        FROM declared LEFT JOIN null_items USING (file_id))
    SELECT file_id, line_no, well_id, {expand_template(_MEASURE_BY_NAME_SQL, MEASUREMENT_COLUMNS)}
    FROM data_lines JOIN layouts USING (file_id)
    WHERE len(tokens) = len(names) AND bad_token IS NULL
"""


def las_unwrap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the multiline records of wrapped LAS files, which the line-by-line loader drops."""
    return las_data.parse_wrapped_records(inputs.las_files(spark, data_dir))


UNWRAPPED_RECORDS_SQL = f"""
    {WITH_LAS},
    wrapped AS (
        SELECT file_id, well_id, flatten(list(tokens ORDER BY line_no)) AS tokens FROM data_lines
        WHERE file_id IN ({_WRAPPED_FILE_IDS_SQL}) GROUP BY ALL),
    records AS (
        SELECT file_id, well_id, record_no, tokens[14 * record_no - 13 : 14 * record_no] AS record
        FROM wrapped, generate_series(1, len(tokens) // 14) numbers(record_no))
    SELECT file_id, record_no, well_id, {expand_template("try_cast(record[{i}] AS DOUBLE) AS {c}", MEASUREMENT_COLUMNS)}
    FROM records WHERE list_bool_and([{is_number_sql("token")} FOR token IN record])
"""


def las_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate LAS files, ignoring differences in file name and whitespace."""
    return las_deliveries.find_duplicate_files(inputs.las_files(spark, data_dir))


DUPLICATE_FILES_SQL = f"""
    {WITH_LAS},
    contents AS (
        SELECT file_id, well_id, delivered_at, list(tokens ORDER BY line_no) AS content
        FROM data_lines GROUP BY ALL)
    SELECT file_id, well_id,
           first(file_id) OVER (PARTITION BY well_id, content ORDER BY delivered_at, file_id)
               AS original_id,
           count(*) OVER (PARTITION BY well_id, content) AS copies,
           file_id <> original_id AS is_duplicate
    FROM contents
"""


def las_depth_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the depth intervals covered by each well's LAS files and the gaps between them."""
    return las_deliveries.compute_depth_coverage(_load_file_samples(spark, data_dir))


DEPTH_COVERAGE_SQL = f"""
    {WITH_LAS},
    ranges AS (
        SELECT well_id, file_id, min(depth) AS top, max(depth) AS base
        FROM file_samples WHERE {is_present_sql("depth")} GROUP BY ALL),
    openings AS (
        SELECT DISTINCT well_id, top FROM ranges a WHERE NOT EXISTS (
            FROM ranges b WHERE b.well_id = a.well_id AND b.top < a.top AND b.base >= a.top)),
    intervals AS (
        SELECT r.well_id, o.top AS top_depth, max(base) AS base_depth, count(*) AS files
        FROM ranges r ASOF JOIN openings o ON r.well_id = o.well_id AND r.top >= o.top GROUP BY ALL)
    SELECT well_id, row_number() OVER downwards AS interval_no, top_depth, base_depth, files,
           top_depth - lag(base_depth) OVER downwards AS hole_above
    FROM intervals WINDOW downwards AS (PARTITION BY well_id ORDER BY top_depth)
"""


def las_depth_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each LAS file's depth shift from the real-time log by gamma ray cross-correlation."""
    samples = inputs.samples(spark, data_dir)
    return las_deliveries.estimate_depth_shifts(
        _load_file_samples(spark, data_dir), samples
    )


_HAS_GAMMA_SQL = "depth > 0 AND dgrc > 0 AND isfinite(depth) AND isfinite(dgrc)"

DEPTH_SHIFTS_SQL = f"""
    {WITH_LAS},
    file_bins AS (
        SELECT file_id, well_id, floor(2 * depth) AS bin, avg(dgrc) AS x
        FROM file_samples WHERE {_HAS_GAMMA_SQL} GROUP BY ALL),
    log_bins AS (
        SELECT well_id, floor(2 * depth) AS bin, avg(dgrc) AS y
        FROM log_samples WHERE {_HAS_GAMMA_SQL} GROUP BY ALL),
    fits AS (
        SELECT file_id, f.well_id, lag / 2 AS depth_shift, count(*) AS pairs,
               corr(x, y) AS correlation
        FROM (SELECT *, unnest(range(-10, 11)) AS lag FROM file_bins) f
        JOIN log_bins l ON l.well_id = f.well_id AND l.bin = f.bin + lag
        GROUP BY ALL HAVING pairs >= 20 AND min(x) < max(x) AND min(y) < max(y))
    FROM fits QUALIFY row_number() OVER (
        PARTITION BY file_id ORDER BY correlation::DECIMAL(14, 12) DESC, depth_shift) = 1
"""


def las_merge_into_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert LAS file samples into the stored real-time log and return the merged table."""
    merged_log = MergedLog(spark, create_scratch_folder(spark, "merged_log"))
    merged_log.start_from(inputs.samples(spark, data_dir))
    merged_log.merge_files(_load_file_samples(spark, data_dir))
    return merged_log.table.read()


MERGED_LOG_SQL = f"""
    {WITH_LAS},
    streamed AS (
        FROM log_samples WHERE {is_present_sql("depth")}
        QUALIFY row_number() OVER (PARTITION BY well_id, depth ORDER BY seq DESC) = 1),
    delivered AS (
        FROM {_FLOAT32_SAMPLES_SQL} WHERE {is_present_sql("depth")}
        QUALIFY row_number() OVER (
            PARTITION BY well_id, depth ORDER BY {_LATEST_DELIVERY_ORDER}) = 1)
    SELECT well_id, {MEASURE_LIST}, 'kept' AS outcome, NULL::BIGINT AS file_id
    FROM streamed ANTI JOIN delivered USING (well_id, depth)
    UNION ALL
    SELECT well_id, depth, {expand_template("delivered.{c}", CURVES)},
           if(seq IS NULL, 'inserted', 'replaced'), file_id
    FROM delivered LEFT JOIN streamed USING (well_id, depth)
"""


def las_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each well's cleaned log to one LAS file and read the files back."""
    export_dir = f"{create_scratch_folder(spark, 'las_export')}/las"
    export_logs(inputs.log(spark, data_dir), export_dir)
    samples = las_data.parse_samples(read_data_lines(spark, export_dir))
    return samples.select("well_id", "line_no", *MEASUREMENT_COLUMNS)


EXPORTED_LINES_SQL = f"""
    {WITH_LOG}
    SELECT well_id, row_number() OVER (PARTITION BY well_id ORDER BY depth) AS line_no,
           {expand_template("coalesce({c}, -999.25) AS {c}", MEASUREMENT_COLUMNS)}
    FROM log
"""
