"""Build the three built-in classifiers and configure custom MLlib estimators to use the same interface."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.regression import RandomForestRegressor

log = logging.getLogger(__name__)

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
BOOSTED = "gbt"
MODEL_NAMES = (LOGISTIC, FOREST, BOOSTED)
TREE_MODELS = (FOREST, BOOSTED)

# Supported hyperparameters and their defaults for each classifier.
DEFAULT_HYPERPARAMETERS = {
    LOGISTIC: {"max_iter": 100, "reg_param": 0.0, "elastic_net_param": 0.0},
    FOREST: {"num_trees": 100, "max_depth": 8, "seed": 42},
    BOOSTED: {"max_iter": 50, "max_depth": 5, "seed": 42},
}
# Rare categories can cause perfect separation, which makes their coefficients diverge without regularisation.
WEAK_L2_PARAMS = {"reg_param": 0.001}
# MLlib output params, most informative first. Only the first one a model supports is computed, as ``OUTPUT_COLUMN``.
OUTPUT_PARAMETERS = ("probabilityCol", "rawPredictionCol", "predictionCol")
OUTPUT_COLUMN = "model_output"

# One of ``MODEL_NAMES``, or any MLlib classifier or regressor.
Classifier = str | Estimator


class UnknownModelError(KeyError):
    """Raised when no classifier has the requested name."""

    def __str__(self) -> str:
        return f"There is no classifier named {self.args[0]!r}; choose from {', '.join(MODEL_NAMES)}"


def resolve_hyperparameters(
    name: str, overrides: Mapping[str, float] | None = None
) -> dict[str, float]:
    """Merge ``overrides`` into a classifier's defaults. Unsupported overrides are ignored with a warning."""
    if name not in DEFAULT_HYPERPARAMETERS:
        raise UnknownModelError(name)
    hyperparams = dict(DEFAULT_HYPERPARAMETERS[name])
    for key, value in (overrides or {}).items():
        if key in hyperparams:
            hyperparams[key] = value
        else:
            log.warning(
                "%s has no hyperparameter %r; it takes %s",
                name,
                key,
                ", ".join(hyperparams),
            )
    return hyperparams


def build_classifier(
    classifier: Classifier, overrides: Mapping[str, float] | None = None
) -> Estimator:
    """Build an estimator that reads ``features`` and ``label`` and writes ``OUTPUT_COLUMN``.

    An estimator passed as ``classifier`` is copied, not mutated. Override keys are MLlib parameter names in snake case.
    """
    if isinstance(classifier, str):
        hyperparams = resolve_hyperparameters(classifier, overrides)
        estimator = _create_estimator(classifier, hyperparams)
    else:
        hyperparams, estimator = overrides or {}, classifier.copy()
    column_params = {"featuresCol": "features", "labelCol": "label"}
    column_params |= dict.fromkeys(filter(estimator.hasParam, OUTPUT_PARAMETERS), "")
    column_params[output_parameter(estimator)] = OUTPUT_COLUMN
    for name, value in (
        column_params | {_camel_case(key): value for key, value in hyperparams.items()}
    ).items():
        estimator.set(estimator.getParam(name), value)
    return estimator


def output_parameter(stage: Estimator | Model) -> str:
    """Return the name of the most informative output parameter that an estimator or model supports."""
    return next(filter(stage.hasParam, OUTPUT_PARAMETERS))


def describe_estimator(estimator: Estimator) -> dict[str, str]:
    """Return an estimator's class name and explicitly set parameters, used to detect a stale saved model."""
    params = {
        param.name: str(estimator.getOrDefault(param))
        for param in estimator.params
        if estimator.isSet(param)
    }
    return {"class": type(estimator).__name__, **params}


def _create_estimator(name: str, hyperparams: Mapping[str, float]) -> Estimator:
    if name == LOGISTIC:
        # Without regularisation, use a tighter tolerance to closely match the maximum likelihood estimate.
        return LogisticRegression(tol=1e-6 if hyperparams["reg_param"] else 1e-9)
    if name == FOREST:
        # Regression on the 0/1 label picks the same splits as Gini impurity, and each leaf keeps its mortality rate.
        # MLlib's forest classifier merges all sibling leaves that predict survival, which for a rare outcome
        # gives most patients the same score and ruins the ranking.
        return RandomForestRegressor(featureSubsetStrategy="sqrt")
    return GBTClassifier()


def _camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(map(str.capitalize, rest))
