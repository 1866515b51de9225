"""Theme classification trained with Spark MLlib.

Text is tokenised into words, hashed into term-frequency vectors, weighted by
IDF and fed to a multinomial Naive Bayes model; every stage is a distributed
MLlib transformer, and training sees only rows that are not held out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def held_out(feedback_id: str = "feedback_id") -> F.Column:
    """Held-out rows: feedback ids ending in 0."""
    return F.col(feedback_id).endswith("0")


def usable_feedback(feedback: DataFrame) -> DataFrame:
    fb = feedback.dropDuplicates(["feedback_id"])
    return fb.filter(F.col("feedback_text").isNotNull() & (F.trim(F.regexp_replace("feedback_text", r"(?U)\s+", " ")) != ""))


def theme_pipeline(num_features: int = 1 << 16, smoothing: float = 0.5) -> Pipeline:
    tok = RegexTokenizer(inputCol="feedback_text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    bigrams = NGram(n=2, inputCol="words", outputCol="bigrams")
    both = SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features")
    label = StringIndexer(inputCol="feedback_theme", outputCol="label", handleInvalid="skip")
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[tok, bigrams, both, tf, idf, label, nb])


def train_theme_model(feedback: DataFrame, model_path: str | None = None) -> PipelineModel:
    train = usable_feedback(feedback).filter(~held_out()).filter(F.col("feedback_theme").isNotNull())
    model = theme_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def predict_themes(model: PipelineModel, feedback: DataFrame) -> DataFrame:
    test = usable_feedback(feedback).filter(held_out())
    labels = model.stages[-2].labels
    # Without the label step, rows of a theme that training never saw stay in.
    scored = PipelineModel([*model.stages[:-2], model.stages[-1]]).transform(test)
    named = IndexToString(inputCol="prediction", outputCol="predicted_theme", labels=labels).transform(scored)
    return named.select("feedback_id", F.col("feedback_theme").alias("recorded_theme"), "predicted_theme")


def confusion(pred: DataFrame) -> DataFrame:
    """Confusion pairs with the overall agreement rate (a window over the small pair table)."""
    pairs = pred.groupBy("recorded_theme", "predicted_theme").agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    agree = F.sum(F.when(F.col("recorded_theme") == F.col("predicted_theme"), F.col("rows")).otherwise(0)).over(everything)
    return pairs.withColumn("agreement_pct", 100.0 * agree / F.sum("rows").over(everything))
