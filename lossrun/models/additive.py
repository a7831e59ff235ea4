"""An additive model with one coefficient per category of each feature, as in a rating table."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, count, lit

from lossrun.functions.arithmetic import or_zero, sigmoid
from lossrun.functions.logic import hashed_map_lookup, explode_records
from lossrun.functions.text import caption
from lossrun.operators.frames import alias_columns
from lossrun.sources.scratch import materialize

# CountVectorizer caps its vocabulary; use the maximum vector length so no category is dropped.
_MAX_VOCAB_SIZE = 2**31 - 1

# L2 regularization strength: effects shrink towards zero as if by this many baseline claims.
SHRINKAGE_CLAIMS = 10


def _category_tokens(features: Mapping[str, Column]) -> list[Column]:
    """Encode each feature as a ``name=value`` token, treating null as its own category."""
    return [concat(lit(f"{name}="), caption(value)) for name, value in features.items()]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: the intercept ``base`` plus the effect of each category seen in training."""

    inputs: Mapping[str, Column]
    effects: Mapping[str, float]
    base: float
    in_log_odds: bool = False

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the prediction as ``output_column``, which is never null."""
        terms = (
            hashed_map_lookup(token, self.effects, "double")
            for token in _category_tokens(self.inputs)
        )
        linear_predictor = sum(map(or_zero, terms), lit(self.base))
        return df.withColumn(
            output_column,
            sigmoid(linear_predictor) if self.in_log_odds else linear_predictor,
        )


def fit_additive(
    df: DataFrame, features: Mapping[str, Column], label: Column, family: str
) -> AdditiveModel:
    """Regress ``label`` on the categorical ``features``, ignoring rows with a null label.

    Every observed category gets a coefficient. ``family`` is ``binomial`` or ``gaussian``.
    """
    training_df = materialize(
        df.where(label.isNotNull())
        .groupBy(*alias_columns(features))
        .agg(count("*").alias("claims"), avg(label).alias("label"))
        .withColumn(
            "tokens", array(*_category_tokens({name: col(name) for name in features}))
        )
    )
    claim_count, min_label, max_label = training_df.agg(
        F.sum("claims"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return AdditiveModel(features, {}, min_label or 0.0)
    params = {
        "weightCol": "claims",
        "regParam": SHRINKAGE_CLAIMS / claim_count,
        "tol": 1e-5,
    }
    if family == "binomial":
        class_rates = {0: 1 - col("label"), 1: col("label")}
        class_records = (
            {"label": class_label, "claims": col("claims") * class_rates[class_label]}
            for class_label in class_rates
        )
        training_df = training_df.select(
            "tokens", explode_records(class_records)
        ).where(col("claims") > 0)
        regression = LogisticRegression(standardization=False, **params)
    else:
        regression = LinearRegression(solver="l-bfgs", standardization=False, **params)
    encoder = CountVectorizer(
        inputCol="tokens", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    )
    encoder_model, regression_model = (
        Pipeline(stages=[encoder, regression]).fit(training_df).stages
    )
    effects = dict(
        zip(
            encoder_model.vocabulary,
            regression_model.coefficients.toArray().tolist(),
            strict=True,
        )
    )
    return AdditiveModel(
        features, effects, regression_model.intercept, in_log_odds=family == "binomial"
    )
