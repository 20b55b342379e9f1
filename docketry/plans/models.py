"""Full-text classifiers that predict an application's acceptance probability and CPC section.

Both use feature hashing, so model size is independent of data volume and no vocabulary has to be built.
Applications whose number ends in 8 or 9 form the holdout set; splitting by application number prevents
duplicates from leaking across the split. Each model has one hyperparameter, tuned on a validation set made up
of the training rows whose number ends in 6 or 7.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    count_if,
    floor,
    get,
    isnull,
    lit,
    right,
)

from docketry.functions.values import is_decided, application_number_key
from docketry.reporting import log
from docketry.schema import ACCEPTED, FREE_TEXT_FIELDS, REJECTED
from docketry.scratch import cached, materialize
from docketry.sources.filesystem import Location, to_spark_uri
from docketry.sources.frames import ensure_min_partitions

NUM_HASHED_FEATURES = 1 << 16
SCORE_BINS = 10_000
REG_PARAMS = (0.01, 0.1, 0.001)
SMOOTHING_PARAMS = (1.0, 0.1, 0.01)

# Categorical features of the decision model. Each is appended to the text as one token: a prefix plus the value in hex.
_CATEGORICAL_FEATURE_EXPRS = {
    "examiner": "examiner_id",
    "section": "left(main_cpc_label, 1)",
    "cpc": "left(main_cpc_label, 4)",
    "ipcr": "left(main_ipcr_label, 4)",
    "uspc": "uspc_class",
}


def _is_held_out() -> Column:
    return right(application_number_key(), lit(1)).isin("8", "9")


def _is_validation_row() -> Column:
    return right(application_number_key(), lit(1)).isin("6", "7").alias("for_tuning")


def _select_best_estimator(
    candidates: Sequence[Estimator],
    features: DataFrame,
    metric_fn: Callable[[DataFrame], float | None],
) -> Estimator:
    """Fit each candidate on the training split and return the first one with the highest validation score."""
    training = features.filter("NOT for_tuning")
    validation = features.filter("for_tuning")
    if training.isEmpty() or validation.isEmpty():
        return candidates[0]

    @inheritable_thread_target(features.sparkSession)
    def fit_and_evaluate(candidate: Estimator) -> float:
        return metric_fn(candidate.fit(training).transform(validation)) or 0.0

    with ThreadPoolExecutor(len(candidates)) as pool:
        scores = list(pool.map(fit_and_evaluate, candidates))
    log.info("quality of each setting on the tuning rows: %s", scores)
    return candidates[scores.index(max(scores))]


def _train_and_save(
    examples: DataFrame,
    candidates: Sequence[Estimator],
    metric_fn: Callable[[DataFrame], float | None],
    folder: str,
    *post_stages: Transformer,
) -> None:
    """Fit the best candidate on labeled text and save it in a PipelineModel with the feature and post-processing stages."""
    target = Location(examples.sparkSession, folder).require_new()
    tokenizer = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"
    )
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    with cached(
        hashing_tf.transform(tokenizer.transform(ensure_min_partitions(examples))).drop(
            "text", "words"
        )
    ) as features:
        model = _select_best_estimator(candidates, features, metric_fn).fit(features)
    PipelineModel([tokenizer, hashing_tf, model, *post_stages]).save(target.address)


def _create_placeholder_examples(spark: SparkSession, classes: int) -> DataFrame:
    """Create one empty-text example per class, so the trained model treats all classes as equally likely."""
    log.warning("there are no records to learn from, so the model can only guess")
    return spark.range(classes).selectExpr(
        "double(id) AS label", "'' AS text", "false AS for_tuning"
    )


def _decision_text() -> Column:
    tokens = (
        F.expr(f"concat('{prefix}', hex({expr}))")
        for prefix, expr in _CATEGORICAL_FEATURE_EXPRS.items()
    )
    return concat_ws(" ", *FREE_TEXT_FIELDS, *tokens).alias("text")


def train_decision_model(records: DataFrame, folder: str) -> None:
    """Train and save a logistic regression on records with a final decision, excluding the holdout set."""
    label = (col("decision") == ACCEPTED).cast("double").alias("label")
    examples = records.filter(is_decided() & ~_is_held_out()).select(
        label, _decision_text(), _is_validation_row()
    )
    if examples.isEmpty():
        examples = _create_placeholder_examples(records.sparkSession, classes=2)
    # Disable standardization so regularization has the most effect on rare words, which have the least evidence.
    candidates = [
        LogisticRegression(regParam=p, maxIter=20, tol=1e-4, standardization=False)
        for p in REG_PARAMS
    ]
    _train_and_save(examples, candidates, _evaluate_auc, folder)


def _evaluate_auc(predicted: DataFrame) -> float | None:
    decision = F.expr(f"if(label = 1, '{ACCEPTED}', '{REJECTED}') AS decision")
    return area_under_roc(
        predicted.select(
            decision, get(vector_to_array("probability"), 1).alias("score")
        )
    )


def score_decisions(records: DataFrame, folder: str) -> DataFrame:
    """Add score, the chance of acceptance by the saved model, and the predicted_decision."""
    scored = PipelineModel.load(to_spark_uri(folder)).transform(
        records.select("*", _decision_text())
    )
    return scored.select(
        *records.columns, vector_to_array("probability")[1].alias("score")
    ).selectExpr(
        "*", f"if(score >= 0.5, '{ACCEPTED}', '{REJECTED}') AS predicted_decision"
    )


def area_under_roc(scored: DataFrame) -> float | None:
    """Approximate ROC AUC from a histogram of the scores, with accepted rows as the positive class."""
    bins = scored.groupBy(floor(col("score") * SCORE_BINS).alias("bin")).agg(
        count_if(col("decision") == ACCEPTED).cast("double").alias("accepted"),
        count_if(col("decision") == REJECTED).cast("double").alias("rejected"),
    )
    ranked = bins.selectExpr(
        "*", "sum(rejected) OVER (ORDER BY bin) - rejected / 2 AS outscored"
    )
    return ranked.selectExpr(
        "try_divide(sum(accepted * outscored), sum(accepted) * sum(rejected))"
    ).first()[0]


def predict_decisions(records: DataFrame, folder: str) -> DataFrame:
    """Train and save the decision model, then reload it to score the holdout rows that have a final decision."""
    train_decision_model(records, folder)
    holdout = score_decisions(records.filter(is_decided() & _is_held_out()), folder)
    scored = materialize(
        holdout.select(
            "application_number",
            "publication_number",
            "decision",
            "score",
            "predicted_decision",
        )
    )
    log.info("held-out area under the ROC curve: %s", area_under_roc(scored))
    return scored


def _cpc_section() -> Column:
    return F.expr(
        "if(left(main_cpc_label, 1) BETWEEN 'A' AND 'H', left(main_cpc_label, 1), NULL)"
    )


def _section_text() -> Column:
    return concat_ws(" ", *FREE_TEXT_FIELDS).alias("text")


def train_section_model(records: DataFrame, folder: str) -> None:
    """Train and save a complement naive Bayes model, which fits in one pass and handles class imbalance well."""
    labeled = records.filter(_cpc_section().isNotNull() & ~_is_held_out())
    sections = sorted(
        row[0] for row in labeled.select(_cpc_section()).distinct().collect()
    )
    if sections:
        label = (
            (array_position(lit(sections), _cpc_section()) - 1)
            .cast("double")
            .alias("label")
        )
        examples = labeled.select(label, _section_text(), _is_validation_row())
    else:
        sections = ["A"]
        examples = _create_placeholder_examples(records.sparkSession, classes=1)
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_section", labels=sections
    )
    candidates = [
        NaiveBayes(modelType="complement", smoothing=smoothing)
        for smoothing in SMOOTHING_PARAMS
    ]
    _train_and_save(examples, candidates, _evaluate_accuracy, folder, label_converter)


def _evaluate_accuracy(predicted: DataFrame) -> float | None:
    return predicted.selectExpr("avg(int(label = prediction))").first()[0]


def suggest_sections(records: DataFrame, folder: str) -> DataFrame:
    """Add a predicted_section column using the saved model."""
    predicted = PipelineModel.load(to_spark_uri(folder)).transform(
        records.select("*", _section_text())
    )
    return predicted.select(*records.columns, "predicted_section")


def predict_sections(records: DataFrame, folder: str) -> DataFrame:
    """Train and save the section model, then reload it to predict sections for the unlabeled and holdout rows."""
    train_section_model(records, folder)
    unseen = records.withColumn("section", _cpc_section()).filter(
        isnull("section") | _is_held_out()
    )
    predicted = materialize(
        suggest_sections(unseen, folder).select(
            "application_number", "publication_number", "section", "predicted_section"
        )
    )
    log.info(
        "held-out accuracy: %s",
        predicted.selectExpr("avg(int(section = predicted_section))").first()[0],
    )
    return predicted
