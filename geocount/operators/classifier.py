"""A learned location-to-country model trained on consensus hand labels.

Features come from the location text only: character 2- to 4-grams of the
lower-cased text with boundary marks, its words, and the label the default
rules give the text (a function of the text, repeated so that it carries
weight).  Features are hashed and fed to Spark ML's multinomial naive Bayes,
which trains in one distributed aggregation pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from geocount.operators.labels import consensus_labels
from geocount.operators.resolve import RuleSet, annotate

# Hashed feature space; the model is a dense (classes x features) matrix, so
# this bounds what is shipped to every task: 250 countries take about 65 MB.
NUM_FEATURES = 1 << 15
RULE_FEATURE_WEIGHT = 4


def _char_grams(text: Column, n: int) -> Column:
    starts = F.coalesce(
        F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1)),
        F.array().cast("array<int>"),
    )
    return F.transform(starts, lambda p: F.concat(F.lit(f"c{n}:"), F.substring(text, p, n)))


def location_features(df: DataFrame, location: str = "location", rules: RuleSet | None = None) -> DataFrame:
    """Add ``tokens``: the feature tokens of the location text."""
    padded = F.concat(F.lit("^"), F.lower(F.trim(F.col(location))), F.lit("$"))
    words = F.transform(
        F.filter(F.split(F.lower(F.col(location)), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0),
        lambda w: F.concat(F.lit("w:"), w),
    )
    annotated = annotate(df.withColumn("_padded", padded), location, rules or RuleSet.default(), into="_rule")
    rule_token = F.concat(F.lit("r:"), F.coalesce(F.col("_rule.label"), F.lit("<none>")))
    return annotated.withColumn(
        "tokens",
        F.concat(
            _char_grams(F.col("_padded"), 2),
            _char_grams(F.col("_padded"), 3),
            _char_grams(F.col("_padded"), 4),
            words,
            F.array_repeat(rule_token, RULE_FEATURE_WEIGHT),
        ),
    ).drop("_padded", "_rule")


def train(training: DataFrame, smoothing: float = 0.1) -> PipelineModel:
    """Fit the model on rows with ``location`` and a non-null ``country``."""
    indexer = StringIndexer(inputCol="country", outputCol="label_index", handleInvalid="skip")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES)
    nb = NaiveBayes(
        featuresCol="features", labelCol="label_index", smoothing=smoothing, modelType="multinomial"
    )
    pipeline = Pipeline(stages=[indexer, tf, nb])
    return pipeline.fit(location_features(training))


def predict(model: PipelineModel, texts: DataFrame, min_confidence: float | None = None) -> DataFrame:
    """Add ``predicted`` (a training country) and ``confidence`` (its posterior probability).

    With ``min_confidence``, predictions below it become null.
    """
    indexer = model.stages[0]
    # Only the feature and classifier stages apply to new texts; the label
    # indexer would need (and filter on) a country column.
    scored = PipelineModel(stages=model.stages[1:]).transform(location_features(texts))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    out = to_label.transform(scored).withColumn("confidence", F.array_max(vector_to_array("probability")))
    if min_confidence is not None:
        out = out.withColumn(
            "predicted", F.when(F.col("confidence") >= min_confidence, F.col("predicted"))
        )
    return out.drop("tokens", "features", "rawPrediction", "probability", "prediction", "label_index")


def labelled_examples(labels: DataFrame) -> DataFrame:
    """Consensus labels that name a country: member_id, location, country."""
    return consensus_labels(labels).where(F.col("country").isNotNull()).select("member_id", "location", "country")


def train_and_evaluate(labels: DataFrame, holdout_modulus: int = 5) -> tuple[PipelineModel, DataFrame]:
    """Train on members whose id is not divisible by ``holdout_modulus``; predict the others.

    Returns the model and one row per held-out member: member_id, location,
    actual, predicted.
    """
    examples = labelled_examples(labels)
    held_out = (F.col("member_id") % holdout_modulus) == 0
    model = train(examples.where(~held_out))
    scored = predict(model, examples.where(held_out))
    return model, scored.select(
        F.col("member_id").cast("bigint"),
        "location",
        F.col("country").alias("actual"),
        "predicted",
    )


def predict_unmatched(profiles: DataFrame, labels: DataFrame, min_confidence: float = 0.5) -> tuple[PipelineModel, DataFrame]:
    """Train on all labelled examples and suggest a country for every text no rule matches."""
    model = train(labelled_examples(labels))
    per_text = (
        profiles.where(F.col("location").isNotNull() & (F.length("location") > 0))
        .groupBy("location")
        .agg(F.count(F.lit(1)).cast("bigint").alias("profiles"))
    )
    unmatched = (
        annotate(per_text, "location", RuleSet.default(), into="_rule")
        .where(F.col("_rule").isNull())
        .drop("_rule")
    )
    scored = predict(model, unmatched, min_confidence)
    return model, scored.select(
        "location",
        F.col("predicted").alias("predicted_country"),
        F.col("confidence").cast("double"),
        "profiles",
    )


def resolver_comparison(judged: DataFrame, training: DataFrame, rules: DataFrame) -> DataFrame:
    """Default rules, supplied ``rules`` and the learned model, country by country.

    ``judged`` labels with a country whose member has no ``training`` label
    are each predicted from their text alone.  Per labelled country: its
    labels, and for each resolver how many rows it gives this country and
    how many of those are right.
    """
    seen = training.select(F.col("member_id").alias("_seen")).distinct()
    rows = judged.where(F.col("country").isNotNull()).join(seen, F.col("member_id") == F.col("_seen"), "left_anti")
    rows = rows.groupBy("location", F.col("country").alias("actual")).agg(F.count("*").alias("n"))
    both = annotate(annotate(rows, rules=RuleSet.default(), into="_default"), rules=rules, into="_custom")
    guesses = predict(train(labelled_examples(training)), both)
    named = {"default": F.col("_default.label"), "custom": F.col("_custom.label"), "model": F.col("predicted")}
    roles = {"labelled": F.col("actual"), **named}
    each = F.explode(F.array(*[F.struct(F.lit(role).alias("role"), c.alias("country")) for role, c in roles.items()]))
    votes = guesses.select("actual", "n", each.alias("vote")).select("n", "vote.*", (F.col("actual") == F.col("vote.country")).alias("right"))
    total = lambda keep: F.coalesce(F.sum(F.when(keep, F.col("n"))), F.lit(0)).cast("bigint")
    columns = [total(F.col("role") == "labelled").alias("labelled")]
    for name in named:
        columns += [
            total(F.col("role") == name).alias(f"{name}_predicted"),
            total((F.col("role") == name) & F.col("right")).alias(f"{name}_correct"),
        ]
    return votes.groupBy("country").agg(*columns).where("labelled > 0")
