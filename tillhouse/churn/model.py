"""Training, inference and persistence for the random forest churn model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.churn.dataset import MODEL_INPUTS
from tillhouse.churn.labels import count_churn
from tillhouse.churn.trees import FlattenedForest
from tillhouse.defaults import SEED
from tillhouse.functions.numbers import safe_ratio
from tillhouse.operators.frames import alias_columns
from tillhouse.runtime.jobs import create_local_df
from tillhouse.runtime.paths import SharedPath
from tillhouse.runtime.scratch import create_scratch_folder
from tillhouse.schemas import CUSTOMER_IDENTITY, DOUBLE, INT, TEXT, build_schema

_TRAINING_ROWS_PER_TASK = 250_000
_MIN_TRAINING_TASKS = 8
_MAX_TRAVERSAL_DEPTH = 8
_MEAN_FEATURES = ("avg_satisfaction", "avg_resolution_hours")


@dataclass(frozen=True)
class ForestSettings:
    """Settings for a forest using Gini impurity, bootstrapping and three candidate features per split.

    If set, `sample_rows` limits training to a hash-based sample of about that many customers.

    Caching node IDs saves CPU, but nearly triples the data each task reads per tree level. Above
    `node_cache_rows` rows, trees up to depth 8 are traversed from the root instead; None always
    enables caching. Caching does not affect the fitted model.
    """

    trees: int = 100
    max_depth: int = 8
    seed: int = SEED
    sample_rows: int | None = None
    node_cache_rows: int | None = 1_000_000

    def caches_nodes(self, row_count: int) -> bool:
        within_cache_limit = (
            self.node_cache_rows is None or row_count <= self.node_cache_rows
        )
        return within_cache_limit or self.max_depth > _MAX_TRAVERSAL_DEPTH


@dataclass(frozen=True)
class ChurnModel:
    """A fitted random forest and its ordered input features."""

    fitted: PipelineModel

    @classmethod
    def fit(
        cls, df: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> ChurnModel:
        """Fit `churned` on the `MODEL_INPUTS` of distinct customers. Scans `df` more than once."""
        row_count = require_both_classes(df)
        if settings.sample_rows is not None and row_count > settings.sample_rows:
            hash_bucket = F.pmod(
                F.xxhash64(F.lit(settings.seed), *CUSTOMER_IDENTITY), F.lit(row_count)
            )
            df = df.filter(hash_bucket < settings.sample_rows)
            row_count = require_both_classes(df)
        forest = RandomForestClassifier(
            labelCol="churned",
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            featureSubsetStrategy="3",
            seed=settings.seed,
            cacheNodeIds=settings.caches_nodes(row_count),
        )
        # Bootstrap sampling depends on row position. Partition and sort by value so the model is
        # independent of the input layout and retried tasks receive the same rows.
        partition_key = F.xxhash64(*CUSTOMER_IDENTITY).alias("_place")
        train_df = df.select(
            partition_key, *_stabilize_features(MODEL_INPUTS), "churned"
        )
        num_partitions = max(_MIN_TRAINING_TASKS, row_count // _TRAINING_ROWS_PER_TASK)
        train_df = train_df.repartition(num_partitions, "_place").sortWithinPartitions(
            *train_df.columns
        )
        assembler = VectorAssembler(inputCols=list(MODEL_INPUTS), outputCol="features")
        pipeline_model = Pipeline(stages=[assembler, forest]).fit(train_df)

        # Clear the training summary: it references the SparkSession and would be serialized with
        # every scoring task, which fails in Spark 4.1 once the session has used an `Observation`.
        pipeline_model.stages[1]._java_obj.setSummary(
            df.sparkSession._jvm.scala.Option.empty()
        )
        return cls(pipeline_model)

    @classmethod
    def load(cls, model_dir: str) -> ChurnModel:
        return cls(PipelineModel.load(model_dir))

    def save(self, model_dir: str) -> None:
        writer = self.fitted.write().overwrite()
        writer.save(
            SharedPath(SparkSession.active(), model_dir).replaceable(
                "metadata", "stages"
            )
        )

    @property
    def inputs(self) -> list[str]:
        return self.fitted.stages[0].getInputCols()

    def input_columns(self) -> list[Column]:
        """Return the feature columns with the same preprocessing used in training."""
        return _stabilize_features(self.inputs)

    def predict(
        self, df: DataFrame, output_col: str = "churn_probability"
    ) -> DataFrame:
        """Add the churn probability, from 0 to 1. Scoring requires no shuffle."""
        prepared_df = df.select(F.struct("*").alias("_row"), *self.input_columns())
        probability = vector_to_array(F.col("probability"))[1]
        return self.fitted.transform(prepared_df).select(
            "_row.*", probability.alias(output_col)
        )

    def predict_at_depths(self, df: DataFrame, depths: Mapping[str, int]) -> DataFrame:
        """Add a churn probability column per name in `depths`, pruning the trees to its depth."""
        full_forest = FlattenedForest.of(self.nodes(df.sparkSession))
        num_features = len(self.inputs)

        def build_probability_column(forest: FlattenedForest) -> Column:
            @F.arrow_udf("double")
            def predict_batch(features: pa.Array) -> pa.Array:
                return pa.array(
                    forest.probabilities(
                        features.flatten().to_numpy().reshape(-1, num_features)
                    )
                )

            return predict_batch(F.array(*self.input_columns()))

        return df.withColumns(
            {
                name: build_probability_column(full_forest.cut_to(depth))
                for name, depth in depths.items()
            }
        )

    def importance(self, spark: SparkSession) -> DataFrame:
        """Return normalized impurity-based feature importances in descending order."""
        importances = self.fitted.stages[1].featureImportances.toArray().tolist()
        indexed = zip(self.inputs, range(1, len(importances) + 1), importances)
        ranked = sorted(indexed, key=lambda row: row[2], reverse=True)
        return create_local_df(
            spark,
            [(*row, rank) for rank, row in enumerate(ranked, start=1)],
            build_schema(feature=TEXT, input_no=INT, importance=DOUBLE, rank_no=INT),
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return the churn `probability`, `active_share` and split for each `tree` and `node`.

        A row goes to the `left` child if the feature at index `tested` is at most `threshold`, and
        to `right` otherwise. Leaves point to themselves. The model is saved and read back because
        MLlib only exposes the tree structure in its persisted form.
        """
        model_dir = create_scratch_folder(spark, "forest") / "saved"
        self.fitted.stages[1].save(str(model_dir))
        nodes_df = spark.read.parquet(str(model_dir / "data")).select(
            "treeID", "nodeData.*"
        )
        active, churned = (F.col("impurityStats")[label] for label in (0, 1))
        return nodes_df.select(
            *alias_columns(
                tree=F.col("treeID"),
                node=F.col("id"),
                probability=F.zeroifnull(safe_ratio(churned, active + churned)),
                active_share=F.zeroifnull(safe_ratio(active, active + churned)),
                tested=F.greatest("split.featureIndex", F.lit(0)),
                threshold=F.zeroifnull(F.get("split.leftCategoriesOrThreshold", 0)),
                left=F.greatest("leftChild", "id"),
                right=F.greatest("rightChild", "id"),
            )
        )


def require_both_classes(df: DataFrame) -> int:
    """Return the row count, raising ValueError if the churned or active class is missing."""
    counts = count_churn(df).first()
    if not counts.churned or not counts.active:
        raise ValueError(
            f"a churn model needs both classes, but the rows hold {counts.churned} churned and "
            f"{counts.active} active customers; check the as-of date against the order dates"
        )
    return counts.churned + counts.active


def _stabilize_features(feature_names: Sequence[str]) -> list[Column]:
    """Cast features to double and round averages to remove noise caused by summation order."""
    columns = {name: F.col(name).cast("double") for name in feature_names}
    columns |= {
        name: F.round(columns[name], 9) for name in _MEAN_FEATURES if name in columns
    }
    return alias_columns(**columns)
