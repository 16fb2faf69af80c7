"""Build the feature table: cleaned offers plus 85 derived columns, imputed and downcast.

Group features are computed on a narrow projection and saved, so the 111 cleaned columns are
shuffled at most once, for the join on ``seq``. All feature state fitted in training is kept in
a :class:`FeatureRecipe`, which gives new offers the same columns on the same scale.

Stored tables hold counts as ints, and the job fails on overflow. If an offer or an order can have
over two billion rows, pass ``wide_counts=True`` to store counts as bigints.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from innpick.functions.expressions import derive_columns, keep, downcast_types
from innpick.functions.row_features import ROW_FEATURES, ROW_FLAGS
from innpick.operators.distributions import ColumnProfile, profile_columns
from innpick.operators.group_features import (
    GROUP_FEATURE_INPUTS,
    GROUP_FEATURES,
    MODEL_FEATURE_FAMILIES,
    OFFER_COUNT,
)
from innpick.operators.grouping import add_group_features
from innpick.operators.imputation import (
    MEAN,
    GroupMeans,
    Imputer,
    fill_with_values,
    resolve_fill_rules,
)
from innpick.operators.layout import join_by_seq_range, by_seq, pack_columns
from innpick.operators.ordering import ArrivalOrder
from innpick.plans.cleaning import (
    fit_imputer,
    quarantine_malformed,
    validate_offer_schema,
    parse_valid_ids,
)
from innpick.plans.feature_store import join_by_seq, load_or_compute_group_features
from innpick.schema import (
    ID_COLUMNS,
    LABEL,
    SEQ,
    UNKNOWN_CODE,
    VALUE_COLUMNS,
    SchemaError,
)
from innpick.session import run_concurrently
from innpick.sources.folders import VersionedFolder
from innpick.sources.tables import Table, staged

DERIVED_FEATURES = (*ROW_FEATURES, *GROUP_FEATURES)

_KEYS = (SEQ, *ID_COLUMNS)


@dataclass(frozen=True)
class FeatureRecipe:
    """Feature engineering state fitted on the training offers.

    ``features`` lists the derived columns in order. ``final_fills`` has a fill value for every
    column, raw or derived, that can still have missing values after cleaning.
    """

    imputer: Imputer
    features: tuple[str, ...]
    final_fills: Mapping[str, float]
    n_training_rows: int

    @property
    def needs_groups(self) -> bool:
        """Whether the recipe includes any group features."""
        return any(name in GROUP_FEATURES for name in self.features)

    @classmethod
    def from_document(cls, document: dict) -> FeatureRecipe:
        """Deserialize a recipe from the output of ``dataclasses.asdict``."""
        typed_fields = {
            "imputer": Imputer(**document["imputer"]),
            "features": tuple(document["features"]),
        }
        return cls(**{**document, **typed_fields})

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the recipe as a new version under ``path``."""
        folder = VersionedFolder(spark, path)
        folder.finish_with(folder.next_path("recipe"), asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureRecipe:
        """Load the latest recipe saved under ``path``."""
        folder = VersionedFolder(spark, path)
        return cls.from_document(folder.document(folder.latest()))


def fit_recipe(
    offers: DataFrame, group_table: Table | None, fill: str | Imputer = MEAN
) -> tuple[FeatureRecipe, DataFrame | None]:
    """Fit the recipe on raw training offers and return it with their group features.

    Group features are saved in ``group_table``; if it is None, the recipe has row features only.
    ``fill`` is the imputation strategy for columns without a name-based rule, or a fitted imputer.
    """
    validate_offer_schema(offers)
    parsed_df = parse_valid_ids(offers)
    imputer = fill if isinstance(fill, Imputer) else fit_imputer(parsed_df, fill)
    cleaned_df = imputer.apply(parsed_df)

    def profile_rows() -> dict[str, ColumnProfile]:
        # Only divisions and all-null columns can leave nulls, and the schema marks those nullable.
        df = derive_columns(cleaned_df, ROW_FEATURES).drop(SEQ, LABEL, *ID_COLUMNS)
        return profile_columns(
            df, [field.name for field in df.schema if field.nullable]
        )

    def profile_groups() -> tuple[dict[str, ColumnProfile], DataFrame | None]:
        if group_table is None:
            return {}, None
        saved_df = load_or_compute_group_features(cleaned_df, group_table).rows
        return profile_columns(saved_df, GROUP_FEATURES), saved_df

    row_stats, (group_stats, group_df) = run_concurrently(
        offers.sparkSession, [profile_rows, profile_groups]
    )
    recipe = FeatureRecipe(
        imputer,
        features=(*ROW_FEATURES, *group_stats),
        final_fills={
            name: stats.mean or 0.0 for name, stats in (row_stats | group_stats).items()
        },
        n_training_rows=row_stats["discount_ratio"].n_rows,
    )
    return recipe, group_df


def featurize(df: DataFrame, recipe: FeatureRecipe) -> DataFrame:
    """Impute offers and derive row features; ``df`` must have parsed ids and any group features.

    Remaining missing values get the training mean, or 0 if training had no value. Arithmetic is in
    double precision, and results are downcast to floats last. Counts stay 64-bit.
    """
    features = (*ROW_FEATURES, *(name for name in df.columns if name in GROUP_FEATURES))
    if features != recipe.features:
        raise SchemaError(
            f"features {features} differ from those of training, {recipe.features}"
        )
    columns = [*(name for name in df.columns if name not in features), *features]
    imputed_df = fill_with_values(
        derive_columns(recipe.imputer.apply(df), ROW_FEATURES), recipe.final_fills
    )
    return downcast_types(keep(imputed_df, columns), _KEYS, wide_counts=True)


def training_features(
    df: DataFrame,
    group_df: DataFrame | None,
    recipe: FeatureRecipe,
    input_columns: Sequence[str],
    extra_df: DataFrame | None = None,
    in_runs: bool = False,
) -> DataFrame:
    """Apply :func:`featurize` to training offers and join group features, partitioned by ``seq``.

    Both sides are downcast before their single shuffle, so only the model's ``input_columns`` need
    to be shuffled. These stay packed during the sort and joins, including the join with
    ``extra_df`` on ``seq``. With ``in_runs``, consecutive offers stay colocated in the join with
    their group features.
    """
    n_rows = recipe.n_training_rows
    row_fills = dict(recipe.final_fills)
    group_fills = {
        name: row_fills.pop(name) for name in GROUP_FEATURES if name in row_fills
    }
    row_df = featurize(
        df, replace(recipe, features=tuple(ROW_FEATURES), final_fills=row_fills)
    )
    row_df, unpack_exprs = pack_columns(row_df, input_columns, "own", ROW_FLAGS)
    partition_for_join = partial(by_seq, n_rows=n_rows, for_join=True)
    if group_df is None:
        joined_df = partition_for_join(row_df)
    else:
        packed_group_df, group_exprs = pack_columns(
            downcast_types(group_df, _KEYS, wide_counts=True), input_columns, "group"
        )
        unpack_exprs |= group_exprs
        if in_runs:
            joined_df = join_by_seq_range(row_df, packed_group_df, n_rows)
        else:
            joined_df = join_by_seq(
                partition_for_join(row_df), partition_for_join(packed_group_df)
            )
    if extra_df is not None:
        joined_df = join_by_seq(joined_df, extra_df)
    extra_columns = [] if extra_df is None else extra_df.columns
    columns = dict.fromkeys([*df.columns, *extra_columns, *recipe.features])
    return fill_with_values(
        keep(derive_columns(joined_df, unpack_exprs), columns), group_fills
    )


def scoring_features(
    offers: DataFrame, recipe: FeatureRecipe, group_table: Table
) -> DataFrame:
    """Build features for new offers using the training fill values and their own group statistics.

    An offer's impression count grows with the dataset, so it is scaled to the training set size.
    """
    validate_offer_schema(offers)
    df = parse_valid_ids(offers)
    if recipe.needs_groups:
        group_df = load_or_compute_group_features(
            recipe.imputer.apply(df), group_table
        ).rows
        n_rows = group_df.count()
        scaled_count = (
            f"try_divide(double({OFFER_COUNT}) * {recipe.n_training_rows}D, {n_rows}D)"
        )
        df = join_by_seq_range(
            df, derive_columns(group_df, {OFFER_COUNT: scaled_count}), n_rows
        )
    return featurize(df, recipe)


def build_features_by_scope(
    offers: DataFrame, scope: str, wide_counts: bool = False
) -> DataFrame:
    """Build the feature table independently for each value of the ``scope`` column.

    All fill values and group statistics come from the row's own scope, such as a chunk or a day, so
    the result is the same as building each scope separately. Ids must already be parsed.
    """
    rules = resolve_fill_rules(VALUE_COLUMNS)
    mean_columns = [name for name, rule in rules.items() if rule == MEAN]
    constant_fills = {
        name: UNKNOWN_CODE for name, rule in rules.items() if rule != MEAN
    }
    means = GroupMeans.fit(offers, [scope], mean_columns)

    def with_row_features(raw_df: DataFrame) -> DataFrame:
        return derive_columns(
            fill_with_values(means.apply(raw_df), constant_fills), ROW_FEATURES
        )

    row_df = with_row_features(offers)
    inputs = staged(keep(row_df, [SEQ, scope, *GROUP_FEATURE_INPUTS]))
    families = [family.within(scope) for family in MODEL_FEATURE_FAMILIES]
    group_df = staged(
        keep(add_group_features(inputs, families), [SEQ, scope, *GROUP_FEATURES])
    )

    def impute_missing(
        df: DataFrame, source_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        null_columns = [
            name
            for name, stats in profile_columns(source_df, columns).items()
            if stats.n_missing
        ]
        dtypes = dict(df.dtypes)
        imputed_df = (
            GroupMeans.fit(source_df, [scope], null_columns).apply(df)
            if null_columns
            else df
        )
        return derive_columns(
            imputed_df,
            {name: f"{dtypes[name]}(coalesce({name}, 0))" for name in null_columns},
        )

    # Raw offers are smaller than their features, so join first to shuffle less data.
    joined_df = join_by_seq_range(
        offers, impute_missing(group_df, group_df, GROUP_FEATURES), group_df.count()
    )
    features = impute_missing(with_row_features(joined_df), row_df, list(ROW_FEATURES))
    # A cleaned column still has nulls only in a scope where all of its values are missing.
    features = derive_columns(
        features, {name: f"coalesce({name}, 0D)" for name in mean_columns}
    )
    return downcast_types(
        keep(features, [*row_df.columns, *GROUP_FEATURES]), [*_KEYS, scope], wide_counts
    )


def build_chunked_features(
    offers: DataFrame, n_chunks: int, output: str, wide_counts: bool = False
) -> DataFrame:
    """Write ``features`` and ``quarantine`` under ``output``, computing features per chunk.

    Rows are chunked in arrival order, so rows with a malformed id still count toward chunk size.
    """
    spark = offers.sparkSession
    validate_offer_schema(offers)

    def build() -> DataFrame:
        arrival_order = ArrivalOrder(offers)
        chunked_df = parse_valid_ids(
            arrival_order.chunked(arrival_order.chunk_size_for(n_chunks))
        )
        features = build_features_by_scope(chunked_df, "chunk_no", wide_counts)
        return Table(spark, f"{output}/features").replace(features)

    return run_concurrently(
        spark, [build, lambda: quarantine_malformed(offers, output)]
    )[0]


def build_training_features(
    offers: DataFrame, output: str, wide_counts: bool = False
) -> DataFrame:
    """Write ``features``, ``recipe``, ``group_features`` and ``quarantine`` under ``output``."""
    spark = offers.sparkSession
    validate_offer_schema(offers)

    def build() -> DataFrame:
        recipe, group_df = fit_recipe(offers, Table(spark, f"{output}/group_features"))
        recipe.save(spark, f"{output}/recipe")
        # A large table needs a shuffle for the join anyway; a small one gains write parallelism.
        joined_df = join_by_seq_range(
            parse_valid_ids(offers), group_df, recipe.n_training_rows
        )
        output_df = downcast_types(featurize(joined_df, recipe), _KEYS, wide_counts)
        return Table(spark, f"{output}/features").replace(output_df)

    return run_concurrently(
        spark, [build, lambda: quarantine_malformed(offers, output)]
    )[0]


def build_scoring_features(
    offers: DataFrame, recipe: FeatureRecipe, output: str, wide_counts: bool = False
) -> DataFrame:
    """Write ``features``, ``group_features`` and ``quarantine`` for new offers under ``output``."""
    spark = offers.sparkSession
    validate_offer_schema(offers)

    def build() -> DataFrame:
        features = scoring_features(
            offers, recipe, Table(spark, f"{output}/group_features")
        )
        output_df = downcast_types(features, _KEYS, wide_counts)
        return Table(spark, f"{output}/features").replace(output_df)

    return run_concurrently(
        spark, [build, lambda: quarantine_malformed(offers, output)]
    )[0]
