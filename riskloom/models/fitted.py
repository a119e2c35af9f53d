"""Scoring and persistence for fitted models and their metadata."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, from_json, lit, zip_with
from pyspark.sql.types import DoubleType, StructField, StructType

from riskloom.distributed.actions import create_local_dataframe, map_concurrently
from riskloom.functions import kernels
from riskloom.functions.scalars import scale_odds
from riskloom.functions.sql import alias, quote
from riskloom.models.binning import CodeValues
from riskloom.models.boosting import AucHistory, TreeSum
from riskloom.models.forest import Forest
from riskloom.models.inputs import Predictor, Storable
from riskloom.models.perceptron import Perceptron
from riskloom.operators.matrix import FEATURES, unpack_arrays
from riskloom.sources.filesystem import FileSystem

VECTOR = "_vector"
PROBABILITY = "_probability"
PREDICTION = "_prediction"

# The first three MODEL_KINDS use MLlib persistence; the rest are saved as Parquet tables.
_TABLE_MODEL_CLASSES = {
    "neural_net": Perceptron,
    "patient_booster": TreeSum,
    "histogram_booster": TreeSum,
    "histogram_forest": Forest,
}
MODEL_KINDS = ("boosted_trees", "random_forest", "classifier", *_TABLE_MODEL_CLASSES)
RECIPE = "recipe"

_PREDICTOR_SCHEMA = (
    "position int, name string, levels array<string>, code_values array<double>, "
    "kind string, held_out_fold int, odds_factor double"
)


def decode_features(code_values: CodeValues) -> Column:
    """Return the ``features`` array with each category code replaced by its encoded value."""
    if not code_values:
        return col(FEATURES)
    first_code_idx = min(code_values)
    lookup_json = json.dumps([values for _, values in sorted(code_values.items())])
    decoded = zip_with(
        from_json(lit(lookup_json), "array<array<double>>"),
        F.slice(FEATURES, first_code_idx + 1, len(code_values)),
        lambda values, code: values[code.cast("int")],
    )
    return concat(F.slice(FEATURES, 1, first_code_idx), decoded)


@dataclass(frozen=True)
class FittedModel:
    """A fitted model with its predictors, encodings and held-out fold, if any.

    Predicted odds are multiplied by ``odds_factor``. For a booster fitted with early stopping on
    AUC, ``watched_aucs`` holds the validation AUC after each round. It is not persisted.
    """

    kind: str
    model: Model | Perceptron | TreeSum
    predictors: tuple[Predictor, ...]
    code_values: CodeValues = field(default_factory=dict)
    held_out_fold: int | None = None
    odds_factor: float = 1.0
    watched_aucs: AucHistory = ()

    @property
    def scorer(self) -> Callable | None:
        """A function that maps a feature matrix to probabilities, or None for MLlib models."""
        if isinstance(self.model, TreeSum):
            return self.model.scorer(self.code_values)
        return self.model.scorer() if isinstance(self.model, Perceptron) else None

    def predict(self, cases: DataFrame, output: str) -> DataFrame:
        """Add the probability of default to the cases of a ``ModelInput`` as column ``output``."""
        if self.scorer:
            return add_probabilities(cases, {output: self}, keep_features=True)
        cases = unpack_arrays(cases)
        decoded_features = decode_features(self.code_values)
        is_classifier = self.model.hasParam("probabilityCol")
        raw_probability = (
            vector_to_array(col(PROBABILITY))[1] if is_classifier else col(PREDICTION)
        )
        vectorized_df = cases.withColumn(VECTOR, array_to_vector(decoded_features))
        scored_df = self.model.transform(vectorized_df).withColumn(
            output, raw_probability
        )
        probability = scale_odds(quote(output), self.odds_factor)
        return scored_df.select(*cases.columns, expr(alias(probability, output)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model under ``path``, along with a table of its predictors and metadata."""
        if self.kind in _TABLE_MODEL_CLASSES:
            self.model.to_table(spark).coalesce(1).write.parquet(f"{path}/model")
        else:
            self.model.write().save(f"{path}/model")
        metadata = self.kind, self.held_out_fold, self.odds_factor
        rows = (
            (idx, name, levels, self.code_values.get(idx), *metadata)
            for idx, (name, levels) in enumerate(self.predictors)
        )
        create_local_dataframe(spark, rows, _PREDICTOR_SCHEMA).coalesce(
            1
        ).write.parquet(f"{path}/predictors")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedModel":
        """Load a saved model. Raises ``ValueError`` if its kind is not in ``MODEL_KINDS``."""
        rows = sorted(read_predictors(spark, path).collect())
        if rows[0].kind not in MODEL_KINDS:
            raise ValueError(
                f"cannot score {path}, which is of the kind {rows[0].kind!r}"
            )
        if rows[0].kind in _TABLE_MODEL_CLASSES:
            model = _TABLE_MODEL_CLASSES[rows[0].kind].from_table(
                spark.read.parquet(f"{path}/model")
            )
        else:
            model = DefaultParamsReader.loadParamsInstance(f"{path}/model", spark)
        return cls(
            rows[0].kind,
            model,
            tuple(
                Predictor(r.name, None if r.levels is None else tuple(r.levels))
                for r in rows
            ),
            {
                row.position: row.code_values
                for row in rows
                if row.code_values is not None
            },
            rows[0].held_out_fold,
            rows[0].odds_factor,
        )


def add_probabilities(
    cases: DataFrame, models: Mapping[str, FittedModel], keep_features: bool = False
) -> DataFrame:
    """Add one probability column per model in a single pass. Each model must have a ``scorer``."""
    scorers = {name: model.scorer for name, model in models.items()}
    score_batches = partial(
        kernels.add_risks, scorers=scorers, column=FEATURES, keep=keep_features
    )
    passthrough_fields = [
        f for f in cases.schema if keep_features or f.name != FEATURES
    ]
    probability_fields = [StructField(name, DoubleType()) for name in models]
    return cases.mapInArrow(
        score_batches, StructType(passthrough_fields + probability_fields)
    )


def read_predictors(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved model's predictor table, with one row per predictor."""
    return spark.read.schema(_PREDICTOR_SCHEMA).parquet(f"{path}/predictors")


def read_tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per node of a saved MLlib ensemble, with ``tree`` and MLlib's node fields."""
    return spark.read.parquet(f"{path}/model/data").selectExpr(
        "treeID AS tree", "nodeData.*"
    )


def read_tree_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read the predictor ``position`` and ``gain`` of every split in a saved tree model."""
    if read_predictors(spark, path).first().kind in _TABLE_MODEL_CLASSES:
        nodes_df = spark.read.parquet(f"{path}/model").selectExpr(
            "inline(arrays_zip(predictors, gains))"
        )
        return nodes_df.filter("gains > 0").toDF("position", "gain")
    splits_df = read_tree_nodes(spark, path).filter("leftChild >= 0")
    return splits_df.selectExpr(
        "split.featureIndex AS position", "gain * rawCount AS gain"
    )


def save_models(
    spark: SparkSession,
    models: Sequence[FittedModel],
    directory: str,
    recipe: Storable | None = None,
) -> None:
    """Save the ensemble members in order, along with their preprocessing recipe if given."""
    if recipe:
        recipe.save(spark, f"{directory}/{RECIPE}")
    models_by_path = {
        f"{directory}/member_{idx:03d}": model for idx, model in enumerate(models)
    }
    map_concurrently(
        spark, lambda path: models_by_path[path].save(spark, path), models_by_path
    )


def list_member_paths(spark: SparkSession, directory: str) -> list[str]:
    """List the paths of the ensemble members written by ``save_models``, in order."""
    names = FileSystem(spark).names_in(directory)
    return [f"{directory}/{name}" for name in names if name.startswith("member_")]


def load_models(spark: SparkSession, directory: str) -> list[FittedModel]:
    """Load the ensemble members written by ``save_models``."""
    paths = list_member_paths(spark, directory)
    return map_concurrently(spark, lambda path: FittedModel.load(spark, path), paths)
