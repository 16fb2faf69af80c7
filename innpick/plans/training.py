"""Train a booking model from labelled offers.

The split is chronological: earlier orders are used for training and later ones are held out, because
the model will score future orders. No order appears in both splits.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, is_dataclass
from functools import cached_property

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innpick.functions.expressions import keep
from innpick.models.boosting import BoostedTrees, split_counts
from innpick.models.examples import (
    Learner,
    assemble_features,
    scored,
    prepare_training_examples,
)
from innpick.operators import encoding
from innpick.operators.imputation import MEAN, Imputer, validate_fallback_method
from innpick.operators.layout import by_seq
from innpick.operators.metrics import classification_report, hit_rates
from innpick.operators.ordering import HOLDOUT, TRAIN, TRAIN_FRACTION, split_groups
from innpick.plans.booking_model import BookingModel
from innpick.plans.cleaning import validate_offer_schema, parse_valid_ids
from innpick.plans.features import FeatureRecipe, fit_recipe, training_features
from innpick.schema import (
    LABEL,
    ORDER,
    POPULARITY_RATIOS,
    PRICE,
    REBATE,
    ROOM,
    SEQ,
    VALUE_COLUMNS,
)
from innpick.session import checkpointed, create_local_dataframe, short_methods
from innpick.sources.tables import Table, staged

log = logging.getLogger(__name__)

# Cleaned columns used as model inputs alongside the derived features.
RAW_INPUTS = (PRICE, REBATE, "rank", "star", *POPULARITY_RATIOS)

SIDE = "side"


@dataclass(frozen=True)
class InputConfig:
    """Configuration for model inputs other than the derived features. Saved with the model.

    ``fill`` is the imputation method for columns without a name-based rule, or an imputer with
    saved values from :func:`innpick.plans.cleaning.load_fill_values`.
    """

    raw_inputs: Sequence[str] = RAW_INPUTS
    fill: str | Imputer = MEAN
    booking_rates: bool = False

    def __post_init__(self) -> None:
        if unknown := [name for name in self.raw_inputs if name not in VALUE_COLUMNS]:
            raise ValueError(f"a model cannot take {', '.join(unknown)} as raw input")
        if not isinstance(self.fill, Imputer):
            validate_fallback_method(self.fill)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature rows with their train/holdout split (``side``) and the model input columns.

    With ``in_runs``, the examples keep the input partitioning, which holds contiguous ``seq`` ranges.
    """

    rows: DataFrame
    inputs: tuple[str, ...]
    recipe: FeatureRecipe
    rates: DataFrame | None = None
    in_runs: bool = False

    @cached_property
    def examples(self) -> DataFrame:
        """All rows as feature vectors, checkpointed because every fit reads them several times.

        MLlib samples by position within a partition. The layout depends only on ``seq``, so a fit is
        reproducible after an executor loss, on another cluster, or with different holdout labels.
        """
        vectors = assemble_features(
            self.rows, self.inputs, [SEQ, ORDER, ROOM, LABEL, SIDE]
        )
        partitioned = (
            vectors if self.in_runs else by_seq(vectors, self.recipe.n_training_rows)
        )
        with short_methods(self.rows.sparkSession):
            return checkpointed(partitioned.sortWithinPartitions(SEQ))

    @property
    def training(self) -> DataFrame:
        """Examples in the training split (earlier orders)."""
        return self.examples.filter(f"{SIDE} = '{TRAIN}'").drop(SIDE)

    @property
    def holdout(self) -> DataFrame:
        """Examples in the holdout split (later orders)."""
        return self.examples.filter(f"{SIDE} = '{HOLDOUT}'").drop(SIDE)

    def with_booking_rates(self) -> TrainingSet:
        """Return a copy with the 32 encoded columns added as inputs.

        Rates are fitted on the training split only. Unseen value pairs fall back to that split's
        overall booking rate.
        """
        rates = checkpointed(
            encoding.fit_rates(self.rows.filter(f"{SIDE} = '{TRAIN}'"))
        )
        encoded_df = encoding.add_encoded_features(self.rows, rates)
        return TrainingSet(
            encoded_df, (*self.inputs, *encoding.ENCODED_COLUMNS), self.recipe, rates
        )

    def model_of(
        self, classifier: Transformer, learner: Learner, **metrics: float
    ) -> BookingModel:
        """Bundle a classifier fitted on these examples with the metadata needed for scoring."""
        settings = (
            asdict(learner)
            if is_dataclass(learner)
            else {"learner": type(learner).__name__}
        )
        return BookingModel(
            classifier, self.inputs, self.recipe, settings, metrics, self.rates
        )


def prepare_training_set(
    offers: DataFrame,
    group_table: Table | None,
    train_share: float = TRAIN_FRACTION,
    choices: InputConfig = InputConfig(),
    in_runs: bool = False,
) -> TrainingSet:
    """Build features for raw labelled offers and split them into train and holdout by order.

    Group features are persisted in ``group_table``. If it is None, the model uses only row-level
    features and can score a stream.

    ``in_runs`` co-locates consecutive offers to reduce disk usage. This does not affect a
    regression fit, but tree models would draw different samples.
    """
    if in_runs and (group_table is None or train_share != 1):
        raise ValueError(
            "only a set with group features and no holdout can be kept in runs"
        )
    validate_offer_schema(offers)
    parsed_df = parse_valid_ids(offers)
    recipe, groups = fit_recipe(offers, group_table, choices.fill)
    if recipe.n_training_rows == 0:
        raise ValueError("there are no offers to train on")
    splits = None
    if train_share != 1:
        # Parsing ids is expensive, and the group table already has each row's parsed order id.
        orders = (
            staged(parsed_df.select(SEQ, ORDER))
            if groups is None
            else group_table.read()
        )
        splits = split_groups(orders.select(SEQ, ORDER), [ORDER], train_share, SIDE)
    inputs = (*choices.raw_inputs, *recipe.features)
    # A single shuffle of the wide rows serves both the joins and the partitioning of the examples.
    features_df = training_features(parsed_df, groups, recipe, inputs, splits, in_runs)
    if splits is None:
        features_df = features_df.withColumn(SIDE, F.lit(TRAIN))
    features_df = keep(features_df, [*parsed_df.columns, SIDE, *recipe.features])
    dataset = TrainingSet(features_df, inputs, recipe, in_runs=in_runs)
    return dataset.with_booking_rates() if choices.booking_rates else dataset


def train(dataset: TrainingSet, learner: Learner = BoostedTrees()) -> BookingModel:
    """Fit on the training split and record the holdout hit rate."""
    classifier = learner.fit(prepare_training_examples(dataset.training))
    result = hit_rates(scored(classifier, dataset.holdout)).first()
    return dataset.model_of(classifier, learner, holdout_hit_rate=result.hit_rate)


def feature_importance(dataset: TrainingSet, classifier: Transformer) -> DataFrame:
    """Rank the features of a boosted-tree model by split count."""
    counts = split_counts(classifier, dataset.inputs)
    gains = dict(
        zip(dataset.inputs, map(float, classifier.featureImportances.toArray()))
    )
    n_splits = sum(counts.values())
    ranking = [
        (name, n, n / n_splits if n_splits else 0.0, rank, gains[name])
        for rank, (name, n) in enumerate(counts.items(), start=1)
    ]
    schema = (
        "feature string, n_splits bigint, split_share double, importance_rank int,"
        " gain_share double"
    )
    return create_local_dataframe(dataset.rows.sparkSession, ranking, schema)


def evaluate_on_training_set(
    dataset: TrainingSet, settings: BoostedTrees, output: str
) -> DataFrame:
    """Fit a model and report in-sample accuracy and AUC, an optimistic bound on holdout results.

    Split counts per feature are logged and written to ``<output>/splits``, in descending order.
    """
    classifier = settings.fit(prepare_training_examples(dataset.training))
    nonzero_counts = {
        name: n for name, n in split_counts(classifier, dataset.inputs).items() if n
    }
    log.info("splits per feature: %s", nonzero_counts)
    Table(dataset.rows.sparkSession, f"{output}/splits").replace(
        feature_importance(dataset, classifier)
    )
    return classification_report(scored(classifier, dataset.training))
