"""Chargeback risk of approved payments, learned from earlier ones.

A logistic regression over what is known when a payment is approved: how the card
was presented, its scheme, the product, the merchant's kind and risk tier, and the
amount. Values that were never seen in training count as unknown.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.plans.analyses import attempts_once

KINDS = ["entry_mode", "card_scheme", "channel", "product_name", "risk_tier", "merchant_segment", "mcc"]


def approved_payments(auths: DataFrame, merchants: DataFrame, products: DataFrame) -> DataFrame:
    """Every approved attempt once, with its traits; those of unknown merchants and products are NULL."""
    attempts = attempts_once(
        auths, ["merchant_id", "payment_product_id", "auth_timestamp", "auth_amount", "entry_mode", "card_scheme", "chargeback_flag"],
        approved_only=True)
    return (
        attempts.join(merchants.select("merchant_id", "risk_tier", "merchant_segment", "mcc"), "merchant_id", "left")
        .join(products.select(F.col("product_id").alias("payment_product_id"), "channel", "product_name"), "payment_product_id", "left")
        .withColumn("amount_size", F.coalesce(F.log1p(F.greatest(F.col("auth_amount").cast("double"), F.lit(0.0))), F.lit(0.0)))
    )


def learn_risk(past: DataFrame, model_path: str) -> PipelineModel | None:
    """Learn from ``past`` payments and store the model; None if none of them was charged back."""
    past = past.filter(F.col("chargeback_flag").isNotNull()).withColumn("label", F.col("chargeback_flag").cast("double"))
    if past.filter("chargeback_flag").isEmpty():
        return None
    # Far more places than there are values of all kinds together.
    traits = FeatureHasher(inputCols=[*KINDS, "amount_size"], outputCol="traits", numFeatures=1 << 14)
    model = Pipeline(stages=[traits, LogisticRegression(featuresCol="traits", regParam=1e-3)]).fit(past)
    model.write().overwrite().save(model_path)
    return model


def score_risk(model: PipelineModel | None, payments: DataFrame) -> DataFrame:
    """``auth_id, risk``: the likelihood of a chargeback, 0 without a model."""
    if model is None:
        return payments.select("auth_id", F.lit(0.0).alias("risk"))
    return model.transform(payments).select("auth_id", vector_to_array("probability")[1].alias("risk"))
