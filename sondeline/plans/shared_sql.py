"""Shared fragments of the DuckDB reference SQL that defines each query's expected result.

The reference SQL favours readability over scalability. The tests compare every query against it.
"""

from collections.abc import Iterable

from sondeline.schema import CURVES, ENRICHED_COLUMNS, FEATURES, MEASUREMENT_COLUMNS


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render and join the template for each name: ``{c}`` is the name, ``{i}`` its index from 1."""
    return separator.join(
        template.format(c=name, i=index) for index, name in enumerate(names, 1)
    )


def is_present_sql(value: str) -> str:
    return f"(isfinite({value}) AND {value} <> -999.25)"


def nullify_non_finite_sql(columns: Iterable[str]) -> str:
    return expand_template("CASE WHEN isfinite({c}) THEN {c} END AS {c}", columns)


def utc_date_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def unpivot_sql(table: str, curves: Iterable[str]) -> str:
    """Build a subquery that unpivots curves into ``curve`` and ``value``, keeping null values."""
    select = f"SELECT *, '{{c}}' AS curve, {{c}} AS value FROM {table}"
    return f"({expand_template(select, curves, ' UNION ALL ')})"


def clean_log_sql(source: str, order_by: str) -> str:
    """Build a query for the latest row per well and valid depth.

    Missing values become null, and phi and sw are added. ``order_by`` must sort newest first.
    """
    return f"""
        SELECT *, {DERIVED_COLUMNS_SQL} FROM (
            SELECT * REPLACE ({expand_template(f"CASE WHEN {is_present_sql('{c}')} THEN {{c}} END AS {{c}}", CURVES)})
            FROM {source} WHERE {is_present_sql("depth")}
            QUALIFY row_number() OVER (PARTITION BY well_id, depth ORDER BY {order_by}) = 1)
    """


def statistics_sql(table: str) -> str:
    return f"""
        SELECT well_id, curve, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
               min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
               quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
               max(value) AS max_value
        FROM {unpivot_sql(table, ENRICHED_COLUMNS)} GROUP BY well_id, curve
    """


def trim_sql(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def is_number_sql(token: str) -> str:
    pattern = r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)"
    return f"regexp_full_match(lower({token}), '{pattern}')"


WHITESPACE_CHARS = r"\t\n\v\f\r\x85\pZ"
MEASURE_LIST = ", ".join(MEASUREMENT_COLUMNS)
SENTINELS_AS_NULL = expand_template("nullif({c}, -999.25) AS {c}", MEASUREMENT_COLUMNS)

DERIVED_COLUMNS_SQL = """
    CASE WHEN r15p NOT IN (0, -999.25) THEN 1 - r15p / 2.65 END AS phi,
    CASE WHEN r09p NOT IN (0, -999.25) AND r39p NOT IN (0, -999.25)
         THEN 1 / nullif(1 + r09p / r39p, 0) END AS sw
"""

# Defines the CTEs log, view_rows, feature_rows and field_log.
WITH_LOG = f"""
    WITH RECURSIVE log AS ({clean_log_sql("log_samples", "seq DESC")}),
    view_rows AS (SELECT * FROM log WHERE depth BETWEEN 7500 AND 11000),
    feature_rows AS (SELECT * FROM log WHERE {expand_template("{c} > 0", FEATURES, " AND ")}),
    field_log AS (
        SELECT log.*, coalesce(field_name, 'unknown') AS field_name,
               coalesce(operator_name, 'unknown') AS operator_name
        FROM log LEFT JOIN wells USING (well_id))
"""

# Defines the CTEs file_lines, header_lines, data_lines and file_samples.
WITH_LAS = rf"""
    WITH split_files AS (
        SELECT file_id, well_id, delivered_at, regexp_split_to_array(las_text, '\r\n|\r|\n') AS raw
        FROM las_files),
    bare_lines AS (
        SELECT file_id, well_id, delivered_at, generate_subscripts(raw, 1) AS place,
               {trim_sql("unnest(raw)")} AS line
        FROM split_files),
    file_lines AS (
        SELECT *, min(place) FILTER (starts_with(line, '~A')) OVER (PARTITION BY file_id) AS marker
        FROM bare_lines WHERE line <> '' AND NOT starts_with(line, '#')),
    header_lines AS (SELECT * FROM file_lines WHERE place < marker),
    data_lines AS (
        SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY place) AS line_no,
               regexp_split_to_array(line, '[{WHITESPACE_CHARS}]+') AS tokens,
               list_filter(tokens, lambda token: NOT {is_number_sql("token")})[1] AS bad_token
        FROM file_lines WHERE place > coalesce(marker, 0)),
    file_samples AS (
        SELECT file_id, line_no, well_id, delivered_at,
               {expand_template("try_cast(tokens[{i}] AS DOUBLE) AS {c}", MEASUREMENT_COLUMNS)}
        FROM data_lines WHERE len(tokens) >= 14 AND bad_token IS NULL)
"""

AS_FLOAT32 = "coalesce(try_cast({c} AS FLOAT)::DOUBLE, {c} * 'inf'::DOUBLE) AS {c}"

_JSON_NUMBER_SQL = """
    CASE WHEN json_type(object, '$.{c}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (object ->> '$.{c}')::DOUBLE END AS {c}
"""

# Defines the CTEs messages and decoded. messages.object is null unless the value is a JSON object.
WITH_MESSAGES = rf"""
    WITH messages AS (
        SELECT *, coalesce(decode(msg_key), 'unknown') AS well_id,
               {utc_date_sql("msg_time")} AS ingest_date,
               decode(msg_value, 'ignore') AS text,
               CASE WHEN encode(text) = msg_value AND json_valid(text)
                         AND regexp_matches(text, '^\s*[{{]')
                    THEN text END AS object
        FROM log_messages WHERE topic = 'well_logs'),
    decoded AS (
        SELECT * REPLACE ({expand_template(AS_FLOAT32, MEASUREMENT_COLUMNS)})
        FROM (SELECT *, {expand_template(_JSON_NUMBER_SQL, MEASUREMENT_COLUMNS)} FROM messages))
"""
