"""Export the statistics panel as a CSV report."""

from pyspark.sql import DataFrame

from sondeline.operators.statistics import (
    compute_curve_statistics,
    format_statistics_panel,
)
from sondeline.schema import ENRICHED_COLUMNS
from sondeline.workspace import materialize


def write_statistics_report(samples: DataFrame, path: str) -> DataFrame:
    """Write each well's panel to a new CSV folder with uppercase curve headers, and return it."""
    panel_df = materialize(format_statistics_panel(compute_curve_statistics(samples)))
    headers = ["Well", "Statistic", *(curve.upper() for curve in ENRICHED_COLUMNS)]
    csv_options = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    panel_df.toDF(*headers).write.csv(path, header=True, **csv_options)
    return panel_df
