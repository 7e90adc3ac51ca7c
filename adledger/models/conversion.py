"""Lead scoring by conversion probability, so that counselors can prioritize calls.

``leads`` are staged leads with their attribution (``source_type``, ``platform``) and ``office``.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from adledger.functions.times import seconds_between
from adledger.operators.relational import with_columns, lookup_join, union_all

_CONTACT_DELAY_SECONDS = seconds_between("created_at", "first_contact_at")

# Interest decays with the log of the time to first contact, measured relative to one hour.
_FEATURES = {
    "log_wait": f"IF({_CONTACT_DELAY_SECONDS} >= 0, ln((1 + {_CONTACT_DELAY_SECONDS}) / 3600), 0)",
    "contact": f"CASE WHEN {_CONTACT_DELAY_SECONDS} >= 0 THEN 'made' WHEN {_CONTACT_DELAY_SECONDS} < 0 THEN 'early' ELSE 'none' END",
    "channel": "concat_ws(' ', source_type, platform)",
    "team": "office",
    "has_email": "email IS NOT NULL",
    "has_phone": "phone IS NOT NULL",
}


def with_outcome(leads: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add ``signed``: whether a signed contract exists for the same ``lead_id``."""
    conversions = contracts.filter("signed_at IS NOT NULL").selectExpr(
        "lead_id", "true AS signed"
    )
    return with_columns(
        lookup_join(leads, conversions.distinct(), ["lead_id"]),
        signed="signed IS NOT NULL",
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=1024
    )
    return hasher.transform(df)


def train(leads: DataFrame, path: str) -> None:
    """Fit a logistic regression on labelled leads and save it to ``path``, which must not exist.

    Categorical features are hashed, so the model has a fixed size and needs no vocabulary.
    """
    examples = with_columns(leads, **_FEATURES).selectExpr(
        *_FEATURES, "double(signed) AS label"
    )
    # One featureless example per class keeps the fit well-defined with little or no history.
    pseudo_examples = leads.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label"
    )
    regression = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
    regression.fit(_hash_features(union_all([examples, pseudo_examples]))).save(path)


def score(leads: DataFrame, path: str) -> DataFrame:
    """Add a ``score`` from 0 to 1 to each lead, using the model saved at ``path``."""
    scored = LogisticRegressionModel.load(path).transform(
        _hash_features(with_columns(leads, **_FEATURES))
    )
    return scored.select(
        *leads.columns, vector_to_array(scored["probability"])[1].alias("score")
    )
