"""Models that estimate a title's status or year from its other fields.

Every field is encoded as tokens, with numbers bucketed by order of magnitude, so a missing value
simply omits a token and a linear model can fit nonlinear relationships. Models are fitted on the
training split only.
"""

from pyspark.ml import Pipeline, Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    col,
    concat,
    count,
    count_distinct,
    datediff,
    floor,
    greatest,
    least,
    lit,
    log2,
    lower,
    transform,
    when,
)

from shelfline.functions.text import (
    KNOWN_STATUSES,
    parse_chapter_number,
    normalize_known_status,
    parse_tag_set,
)
from shelfline.learning.holdout import assign_split
from shelfline.operators.versions import current_rows
from shelfline.workspace import materialize

MIN_PLAUSIBLE_YEAR = 1900
# Feature hashing keeps the model size fixed without dropping any tokens.
_NUM_FEATURES = 1 << 15


def estimate_statuses(snapshot: DataFrame) -> DataFrame:
    """Return each title's known status (``label``), ``predicted`` status and ``confidence``."""
    year_token = _feature_token("year", floor(_plausible_year() / 5))
    examples = _build_examples(
        snapshot, normalize_known_status(col("status")), year_token
    )
    statuses = lit(list(KNOWN_STATUSES))
    examples = examples.withColumn("target", array_position(statuses, col("label")) - 1)
    n_train, n_labels, fallback_label = _summarize_training_set(examples)
    if n_labels < 2:
        predicted = lit(fallback_label or KNOWN_STATUSES[0])
        confidence = lit((n_train + 1) / (n_train + len(KNOWN_STATUSES)))
    else:
        estimator = LogisticRegression(
            regParam=3 / n_train, standardization=False, maxIter=20
        )
        examples = _fit_and_predict(estimator, examples)
        predicted = statuses[col("prediction").cast("int")]
        confidence = array_max(vector_to_array("probability"))
    return examples.select(
        "manga_id",
        "role",
        "label",
        predicted.alias("predicted"),
        confidence.alias("confidence"),
    )


def estimate_years(snapshot: DataFrame) -> DataFrame:
    """Return each title's ``known_year`` (null unless plausible) and ``predicted_year``."""
    status_token = _feature_token("status", normalize_known_status(col("status")))
    examples = _build_examples(snapshot, _plausible_year(), status_token).withColumn(
        "target", col("label")
    )
    n_train, n_labels, fallback_label = _summarize_training_set(examples)
    if n_labels < 2:
        examples = examples.withColumn("prediction", lit(fallback_label).cast("double"))
    else:
        estimator = LinearRegression(
            regParam=20 / n_train, standardization=False, solver="l-bfgs", maxIter=30
        )
        examples = _fit_and_predict(estimator, examples)
    clamped_year = greatest(
        least("prediction", F.year("load_date")), lit(MIN_PLAUSIBLE_YEAR)
    )
    return examples.select(
        "manga_id",
        "role",
        col("label").alias("known_year"),
        clamped_year.alias("predicted_year"),
    )


def _plausible_year() -> Column:
    year = col("year")
    return when(year.between(MIN_PLAUSIBLE_YEAR, F.year("load_date")), year)


def _feature_token(field: str, value: Column) -> Column:
    return concat(lit(f"{field}="), value)


def _log2_bucket(value: Column) -> Column:
    return floor(log2(F.abs(value) + 1))


def _build_examples(
    snapshot: DataFrame, label: Column, extra_token: Column
) -> DataFrame:
    days_since_update = datediff("load_date", col("updated_at").cast("date"))
    scalar_tokens = array(
        lit("title"),
        _feature_token("idle", _log2_bucket(days_since_update)),
        _feature_token(
            "chapter", _log2_bucket(parse_chapter_number(col("last_chapter")))
        ),
        extra_token,
    )
    tag_tokens = transform(
        parse_tag_set(lower("tags")), lambda tag: _feature_token("tag", tag)
    )
    return materialize(
        current_rows(snapshot).select(
            "manga_id",
            "load_date",
            label.alias("label"),
            assign_split(label, col("manga_id")).alias("role"),
            concat(array_compact(scalar_tokens), tag_tokens).alias("tokens"),
        )
    )


def _summarize_training_set(examples: DataFrame) -> tuple:
    """Return the training split's row count, distinct label count and minimum label."""
    train_examples = examples.filter(col("role") == "train")
    return train_examples.agg(
        count("*"), count_distinct("label"), F.min("label")
    ).first()


def _fit_and_predict(estimator: Predictor, examples: DataFrame) -> DataFrame:
    vectorizer = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES
    )
    pipeline = Pipeline(stages=[vectorizer, estimator.setLabelCol("target")])
    return pipeline.fit(examples.filter(col("role") == "train")).transform(examples)
