"""Save and load encodings fitted on the training offers, for use on unlabelled datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from innpick.functions.expressions import derive_columns
from innpick.operators.encoding import cross_code, fit_rates, merge_rates
from innpick.sources.tables import Table


def save_encodings(offers: DataFrame, table: Table) -> DataFrame:
    """Save the counts, rate and cross code of every value pair in the labelled offers."""
    cross_code_expr = cross_code("tag_code", "service_code")
    return table.replace(
        derive_columns(fit_rates(offers), {"cross_code": cross_code_expr})
    )


def load_encodings(table: Table) -> DataFrame:
    """Load the saved rates, merged to one row per value pair so that lookup joins cannot fan out."""
    return merge_rates(table.read())
