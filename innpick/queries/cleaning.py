"""Parse ids and impute missing values in the training offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innpick.functions.expressions import derive_columns, keep
from innpick.functions.ids import id_number
from innpick.operators import imputation
from innpick.operators.ordering import ArrivalOrder
from innpick.plans import cleaning
from innpick.queries.overview import OUTPUT_LABELLED_COLUMNS
from innpick.queries.splits import N_CHUNKS
from innpick.schema import ID_COLUMNS, PRICE, REBATE, SEQ, VALUE_COLUMNS
from innpick.session import new_run_folder
from innpick.sources.catalog import read_table
from innpick.sources.tables import Table

FALLBACK_COLUMNS = tuple(imputation.columns_without_name_rule(VALUE_COLUMNS))
CHUNK_FILLED_COLUMNS = (
    PRICE,
    REBATE,
    "star",
    "user_avgprice",
    "user_avgprice_1week",
    "room_30days_realratio",
)


def parse_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the six id columns as integers and flag rows with a malformed id."""
    ids_df = keep(read_table(spark, data_dir, "train_offers"), [SEQ, *ID_COLUMNS])
    parsed_df = derive_columns(ids_df, {name: id_number(name) for name in ID_COLUMNS})
    return derive_columns(
        parsed_df, {"malformed": " OR ".join(f"{name} IS NULL" for name in ID_COLUMNS)}
    )


def clean_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert offers to a numeric table, imputing codes with 10 and other columns with the mean."""
    offers = read_table(spark, data_dir, "train_offers")
    return keep(
        cleaning.clean_offers(offers, new_run_folder(spark, "clean")),
        OUTPUT_LABELLED_COLUMNS,
    )


def impute_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the offers with mode imputation as the fallback, so ranks and stars stay integers."""
    offers = read_table(spark, data_dir, "train_offers")
    cleaned_df = cleaning.clean_offers(
        offers, new_run_folder(spark, "clean"), imputation.MODE
    )
    return keep(cleaned_df, OUTPUT_LABELLED_COLUMNS)


def fit_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each column's fill value, so that later data is imputed consistently."""
    table = Table(spark, new_run_folder(spark, "fill-values"))
    return cleaning.save_fill_values(read_table(spark, data_dir, "train_offers"), table)


def fit_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save approximate medians as fill values, for tables too large for exact medians."""
    table = Table(spark, new_run_folder(spark, "fill-values"))
    medians_df = cleaning.save_approx_medians(
        read_table(spark, data_dir, "train_offers"), table
    )
    return medians_df.drop("fill_rule")


def _impute_with(method: str, spark: SparkSession, data_dir: str) -> DataFrame:
    df = keep(read_table(spark, data_dir, "train_offers"), [SEQ, *FALLBACK_COLUMNS])
    rules = imputation.resolve_fill_rules(FALLBACK_COLUMNS, method)
    return imputation.Imputer.fit(df, rules).apply(df)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute columns that have no name-based rule with their mode."""
    return _impute_with(imputation.MODE, spark, data_dir)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute columns that have no name-based rule with their exact median."""
    return _impute_with(imputation.MEDIAN, spark, data_dir)


def fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill columns that have no name-based rule, in arrival order."""
    return _impute_with(imputation.FORWARD, spark, data_dir)


def fill_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill columns that have no name-based rule, in arrival order."""
    return _impute_with(imputation.BACKWARD, spark, data_dir)


def impute_by_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the table into eight chunks and impute with per-chunk means to account for drift."""
    offers = read_table(spark, data_dir, "train_offers")
    ordering = ArrivalOrder(keep(offers, [SEQ, *CHUNK_FILLED_COLUMNS]))
    chunked_df = ordering.chunked(ordering.chunk_size_for(N_CHUNKS))
    imputed_df = imputation.fill_with_group_means(
        chunked_df, ["chunk_no"], CHUNK_FILLED_COLUMNS
    )
    return keep(imputed_df, [SEQ, "chunk_no", *CHUNK_FILLED_COLUMNS])
