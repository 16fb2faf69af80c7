"""Convert raw offers to a numeric table by parsing ids and imputing missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innpick.functions.expressions import derive_columns
from innpick.functions.ids import any_malformed, parse_validated_id
from innpick.operators.distributions import COLUMN_NAME, approx_medians, profile_columns
from innpick.operators.imputation import (
    CONSTANT,
    MEAN,
    MEDIAN,
    Imputer,
    resolve_fill_rules,
)
from innpick.schema import (
    ID_COLUMNS,
    LABEL,
    TABLE_TYPES,
    UNKNOWN_CODE,
    VALUE_COLUMNS,
    require_types,
)
from innpick.session import create_local_dataframe, run_concurrently
from innpick.sources.tables import Table


def validate_offer_schema(offers: DataFrame) -> None:
    """Validate raw offers, labelled or not, against the declared schema."""
    table_name = "train_offers" if LABEL in offers.columns else "test_offers"
    require_types(offers, TABLE_TYPES[table_name], "offers")


def parse_valid_ids(
    offers: DataFrame, id_columns: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Drop rows with a malformed id and parse the remaining ids as numbers; missing ids become 0."""
    valid_df = offers.filter(f"NOT {any_malformed(id_columns)}")
    return derive_columns(
        valid_df, {name: parse_validated_id(name) for name in id_columns}
    )


def filter_malformed_ids(offers: DataFrame) -> DataFrame:
    """Return the rows that :func:`parse_valid_ids` drops, unchanged."""
    return offers.filter(any_malformed(ID_COLUMNS))


def quarantine_malformed(offers: DataFrame, output: str) -> DataFrame:
    """Write rows with a malformed id to ``<output>/quarantine`` for repair and redelivery."""
    return Table(offers.sparkSession, f"{output}/quarantine").replace(
        filter_malformed_ids(offers)
    )


def fit_imputer(offers: DataFrame, fallback: str = MEAN) -> Imputer:
    """Fit an imputer on the value columns, which exclude ``seq``, the ids and the label."""
    columns = [name for name in offers.columns if name in VALUE_COLUMNS]
    return Imputer.fit(offers, resolve_fill_rules(columns, fallback))


def parse_and_impute(offers: DataFrame, fallback: str = MEAN) -> DataFrame:
    """Parse ids and impute missing values using statistics from the same offers."""
    parsed_df = parse_valid_ids(offers)
    return fit_imputer(parsed_df, fallback).apply(parsed_df)


def clean_offers(offers: DataFrame, output: str, fallback: str = MEAN) -> DataFrame:
    """Write the cleaned offers to ``<output>/offers`` and quarantine those with a malformed id."""
    rules = resolve_fill_rules(VALUE_COLUMNS, fallback)
    validate_offer_schema(offers)
    parsed_df = parse_valid_ids(offers)
    table = Table(offers.sparkSession, f"{output}/offers")
    cleaned_df, _ = run_concurrently(
        offers.sparkSession,
        [
            lambda: table.replace(Imputer.fit(parsed_df, rules).apply(parsed_df)),
            lambda: quarantine_malformed(offers, output),
        ],
    )
    return cleaned_df


def save_fill_values(offers: DataFrame, table: Table) -> DataFrame:
    """Compute each column's fill value and save it with the missing and non-missing counts."""
    rules = resolve_fill_rules(VALUE_COLUMNS)
    report = [
        (
            name,
            rules[name],
            profile.n_missing,
            profile.n_present,
            float(UNKNOWN_CODE) if rules[name] == CONSTANT else profile.mean,
        )
        for name, profile in profile_columns(
            parse_valid_ids(offers), VALUE_COLUMNS
        ).items()
    ]
    schema = (
        f"{COLUMN_NAME} string, fill_rule string, n_missing bigint, n_present bigint,"
        " fill_value double"
    )
    return table.replace(create_local_dataframe(offers.sparkSession, report, schema))


def save_approx_medians(offers: DataFrame, table: Table) -> DataFrame:
    """Save approximate column medians as fill values, in one pass without shuffling raw values."""
    medians = approx_medians(offers, VALUE_COLUMNS).withColumnRenamed(
        "median", "fill_value"
    )
    return table.replace(medians.withColumn("fill_rule", F.lit(MEDIAN)))


def load_fill_values(table: Table) -> Imputer:
    """Build an imputer from the fill values in ``table``, which has one row per column."""
    rows = table.read().collect()
    return Imputer(
        rules={row[COLUMN_NAME]: row.fill_rule for row in rows},
        values={row[COLUMN_NAME]: row.fill_value for row in rows},
    )
