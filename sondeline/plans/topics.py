"""Data quality queries for the messages in the sample topic."""

from pyspark.sql import DataFrame, SparkSession

from sondeline.jobs.quarantine import quarantine_messages
from sondeline.operators import messages
from sondeline.plans import inputs
from sondeline.plans.shared_sql import WITH_MESSAGES, expand_template, is_present_sql
from sondeline.schema import MEASUREMENT_COLUMNS
from sondeline.workspace import create_scratch_folder


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate messages against the sample schema, and quarantine invalid ones with a reason."""
    path = f"{create_scratch_folder(spark, 'message_quarantine')}/messages"
    _, quarantined = quarantine_messages(inputs.messages(spark, data_dir), path)
    return quarantined.select(
        "msg_partition", "msg_offset", "reason", "bad_fields", "value_bytes"
    )


QUARANTINED_MESSAGES_SQL = f"""
    {WITH_MESSAGES},
    checked AS (
        SELECT *, concat_ws(',', {expand_template("if({c} IS NULL, '{c}', NULL)", MEASUREMENT_COLUMNS)}) AS failing,
               coalesce(octet_length(msg_value), 0) AS value_bytes
        FROM decoded)
    SELECT msg_partition, msg_offset,
           CASE WHEN value_bytes = 0 THEN 'empty' WHEN object IS NULL THEN 'not_object'
                WHEN failing <> '' THEN 'bad_fields' WHEN msg_key IS NULL THEN 'no_key'
                END AS reason,
           if(reason = 'bad_fields', failing, NULL) AS bad_fields, value_bytes
    FROM checked WHERE reason IS NOT NULL
"""


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types that rigs send each day to detect schema drift."""
    return messages.schema_drift(inputs.messages(spark, data_dir))


SCHEMA_DRIFT_SQL = f"""
    {WITH_MESSAGES},
    fields AS (
        SELECT ingest_date AS msg_date, msg_key, field.key AS json_field,
               CASE WHEN field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                    WHEN field.type = 'VARCHAR' THEN 'string'
                    ELSE lower(field.type) END AS json_type
        FROM messages, json_each(object) field
        QUALIFY field.id = max(field.id) OVER (PARTITION BY msg_partition, msg_offset, field.key))
    SELECT msg_date, json_field, json_type, count(*) AS messages, count(DISTINCT msg_key) AS wells,
           json_field IN {MEASUREMENT_COLUMNS} AS in_schema,
           msg_date = min(msg_date) OVER (PARTITION BY json_field, json_type) AS is_new
    FROM fields GROUP BY msg_date, json_field, json_type
"""


def topic_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the raw store to find depths that were sent but never stored."""
    return messages.reconcile(
        inputs.messages(spark, data_dir), inputs.samples(spark, data_dir)
    )


RECONCILIATION_SQL = f"""
    {WITH_MESSAGES},
    sent AS (SELECT DISTINCT well_id, depth, true AS is_sent FROM decoded),
    stored AS (SELECT DISTINCT well_id, depth, true AS is_stored FROM log_samples)
    SELECT well_id, count(*) FILTER (is_sent AND is_stored) AS in_both,
           count(*) FILTER (is_stored IS NULL) AS topic_only,
           count(*) FILTER (is_sent IS NULL) AS store_only,
           min(depth) FILTER (is_stored IS NULL) AS first_lost_depth
    FROM sent FULL JOIN stored USING (well_id, depth) WHERE {is_present_sql("depth")} GROUP BY ALL
"""
