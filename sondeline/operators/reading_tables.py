"""Tables of labelled readings for the viewer, with user-defined filtering and sorting."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, col, desc_nulls_last

from sondeline.operators.groups import keep_last
from sondeline.operators.series import with_global_row_number
from sondeline.operators.tracks import with_default_labels
from sondeline.operators.view import clean_readings, filter_valid_depths
from sondeline.schema import CURVES, VIEW_WINDOW, DepthWindow

TABLE_COLUMNS = ("well_id", "depth", "mnemonic", "descr", "unit", "reading")

Filter = Callable[[Column], Column]

COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "contains": lambda column, text: column.contains(text),
}


def build_column_filters(
    conditions: Iterable[tuple[str, str, object]],
) -> dict[str, Filter]:
    """Build one filter per column by ANDing its ``(column, comparison, value)`` conditions."""
    conditions_by_column: dict[str, list] = {}
    for name, comparison, value in conditions:
        if comparison not in COMPARISONS:
            raise ValueError(f"{comparison!r} is none of {list(COMPARISONS)}.")
        is_numeric = name in ("depth", "reading") and comparison != "contains"
        conditions_by_column.setdefault(name, []).append(
            (comparison, float(value) if is_numeric else value)
        )

    def build_filter(clauses: list) -> Filter:
        return lambda column: reduce(
            operator.and_, (COMPARISONS[op](column, v) for op, v in clauses)
        )

    return {
        name: build_filter(clauses) for name, clauses in conditions_by_column.items()
    }


def get_curve_labels(catalog: DataFrame) -> DataFrame:
    """Return the mnemonic, description and unit of all 13 curves, including uncatalogued ones."""
    curves = catalog.sparkSession.sql(f"SELECT explode(array{CURVES}) AS curve")
    labels = with_default_labels(curves.join(catalog, "curve", "left"))
    return labels.selectExpr("curve", "upper(curve) AS mnemonic", "descr", "unit")


def build_labelled_readings(
    view: DataFrame,
    catalog: DataFrame,
    filters: Mapping[str, Filter] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the view to one labelled row per well, depth and curve, and apply column filters.

    Label filters are applied first, so that the curves they exclude are never read. The view's
    columns in ``keep`` are passed through.
    """
    filters = filters or {}

    def apply_filters(df: DataFrame) -> DataFrame:
        predicates = (
            filter_fn(col(name))
            for name, filter_fn in filters.items()
            if name in df.columns
        )
        return reduce(lambda acc, predicate: acc.filter(predicate), predicates, df)

    if unknown_cols := filters.keys() - set(TABLE_COLUMNS):
        raise ValueError(f"The table has no columns {sorted(unknown_cols)}.")
    labels = apply_filters(get_curve_labels(catalog))
    curves = (
        [curve for (curve,) in labels.select("curve").collect()] if filters else CURVES
    )
    readings = view.unpivot(
        ["well_id", "depth", *keep], list(curves or CURVES), "curve", "reading"
    )
    return (
        apply_filters(readings)
        .join(broadcast(labels), "curve")
        .select(*TABLE_COLUMNS, *keep)
    )


def build_parameter_table(
    samples: DataFrame, catalog: DataFrame, window: DepthWindow = VIEW_WINDOW
) -> DataFrame:
    """Return each well's current readings from its deepest row, with blank text for nulls."""
    deepest_rows = keep_last(
        filter_valid_depths(samples, window), ["well_id"], ["depth", "seq"]
    )
    return build_labelled_readings(clean_readings(deepest_rows), catalog).selectExpr(
        "well_id",
        "mnemonic",
        "depth",
        "descr",
        "unit",
        "reading",
        "coalesce(string(reading), '') AS value_text",
    )


def sort_table(df: DataFrame, column: str, descending: bool = False) -> DataFrame:
    """Number the rows of a view or ``build_labelled_readings`` result globally by ``column``.

    Nulls sort last, and ties are broken by well, depth and mnemonic.
    """
    direction = desc_nulls_last if descending else asc_nulls_last
    tiebreakers = [
        name for name in ("well_id", "depth", "mnemonic") if name in df.columns
    ]
    return with_global_row_number(
        df, [direction(column), *tiebreakers], "row_no"
    ).select("row_no", *df.columns)
