"""Train, save, apply and evaluate a logistic regression model on raw feature columns."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if

from chronomart.jobs.audit import with_recorded_at
from chronomart.sources.local import local_rows
from chronomart.sources.tables import Table

LABEL = "label"
HASHED_FEATURES = 4096
QUALITY_COLUMNS = "model string, positives bigint, negatives bigint, mean_score double, area_under_roc double"


@dataclass(frozen=True)
class Classifier:
    """A binary classifier saved at `path`. Numeric features are continuous, strings and booleans are
    categorical, and nulls are ignored.
    """

    path: str

    @classmethod
    def train(
        cls, examples: DataFrame, features: Sequence[str], folder: str, reg_param: float
    ) -> Classifier:
        """Fit a model to the boolean `label` with L2 strength `reg_param` and save it in a new subfolder of `folder`.

        One featureless example per class is added as a weak prior, so training succeeds even when the input
        is empty or contains only one class.
        """
        prior = local_rows(
            examples.sparkSession, [(False,), (True,)], f"{LABEL} boolean"
        )
        labeled = examples.select(*features, LABEL).unionByName(
            prior, allowMissingColumns=True
        )
        hasher = FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
        )
        vectors = hasher.transform(labeled.withColumn(LABEL, col(LABEL).cast("double")))
        model = LogisticRegression(regParam=reg_param, maxIter=50, tol=1e-4).fit(
            vectors
        )
        path = f"{folder}/{uuid.uuid4().hex}"
        hasher.save(f"{path}/features")
        model.save(f"{path}/regression")
        return cls(path)

    def score(self, df: DataFrame, name: str) -> DataFrame:
        """Add the positive-class probability as column `name`, rounded to six decimals for reproducibility."""
        vectors = FeatureHasher.load(f"{self.path}/features").transform(df)
        predictions = LogisticRegressionModel.load(f"{self.path}/regression").transform(
            vectors
        )
        return predictions.select(
            *df.columns, F.round(vector_to_array(col("probability"))[1], 6).alias(name)
        )

    def record_quality(
        self, scored: DataFrame, score_column: str, table: Table
    ) -> None:
        """Evaluate scores against held-out labels and append the metrics to `table`. Unlabeled rows are ignored."""
        label = col(LABEL)
        labeled = scored.filter(label.isNotNull())
        positives, negatives, mean_score = labeled.agg(
            count_if(label), count_if(~label), avg(score_column)
        ).first()
        auc = None
        if positives and negatives:
            evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_column)
            auc = evaluator.evaluate(labeled.select(score_column, label.cast("double")))
        metrics = local_rows(
            table.spark,
            [(self.path, positives, negatives, mean_score, auc)],
            QUALITY_COLUMNS,
        )
        table.append(with_recorded_at(metrics))
