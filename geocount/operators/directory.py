"""The best-known country of every profile, and the words its members use in their bios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocount.operators.reports import located, matched_only
from geocount.operators.resolve import annotate_by_join, checked_rules
from geocount.session import checkpoint_dir


def member_country_directory(profiles: DataFrame, rules: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per current profile: its country and the source that gave it.

    The first source with an answer decides: ``rule`` (whole-word matching
    with ``rules``), ``label`` (more than half of the labels of the same text
    agree), ``account`` (the commonest country of the account's other
    profiles, ties to the smallest name), else ``none``.
    """
    checkpoint_dir(profiles.sparkSession)
    profiles = profiles.select("id", "site_id", "account_id", "location").checkpoint()  # read several times below
    texts = located(profiles).select("location").distinct()
    by_rule = annotate_by_join(texts, checked_rules(rules), whole_words=True)
    votes = labels.groupBy("location", "country").agg(F.count("*").alias("n")).groupBy(F.col("location").alias("_text")).agg(
        F.sum("n").alias("total"), F.max(F.when(F.col("country").isNotNull(), F.struct("n", "country"))).alias("top")
    )
    agreed = votes.where(F.col("top.n") * 2 > F.col("total")).select("_text", F.col("top.country").alias("label"))
    answers = by_rule.join(agreed, F.col("location") == F.col("_text"), "left").select(
        F.col("location").alias("_text"),
        F.coalesce("rule.label", "label").alias("country"),
        F.when(F.col("rule").isNotNull(), "rule").otherwise("label").alias("source"),
    ).where(F.col("country").isNotNull())
    known = profiles.join(answers, F.col("location") == F.col("_text"), "left").select("id", "site_id", "account_id", "country", "source")
    known = known.checkpoint()
    commonest = (
        known.where(F.col("account_id").isNotNull() & F.col("country").isNotNull())
        .groupBy("account_id", "country")
        .agg(F.count("*").alias("n"))
        .groupBy(F.col("account_id").alias("_account"))
        .agg(F.min(F.struct((-F.col("n")).alias("n"), "country")).alias("top"))
        .select("_account", F.col("top.country").alias("usual"))
    )
    # Only profiles of an account and without a country need to be looked up.
    asks = F.col("country").isNull() & F.col("account_id").isNotNull()
    by_account = known.where(asks).join(commonest, F.col("account_id") == F.col("_account"), "left").select(
        "id", "site_id", "account_id", F.col("usual").alias("country"), F.when(F.col("usual").isNotNull(), "account").alias("source")
    )
    return known.where(~asks).unionByName(by_account).withColumn("source", F.coalesce("source", F.lit("none")))


def bio_words_by_country(profiles: DataFrame, k: int = 20, rules=None) -> DataFrame:
    """The ``k`` words per country that most exceed the users expected from the country's size.

    A member is a distinct pair of id and country and uses each word of its bios once.
    Markup between ``<`` and ``>`` is no text.
    """
    text = F.lower(F.regexp_replace("about_me", r"<[^>]*>", " "))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), 1))
    rows = matched_only(profiles.where(F.col("about_me").isNotNull()).select("id", "location", words.alias("words")), rules)
    checkpoint_dir(profiles.sparkSession)
    rows = rows.select("id", "country", "words").checkpoint().where(F.size("words") > 0)  # read several times below
    bios = rows.groupBy("id", "country").agg(F.count("*").alias("bios"))
    members = bios.groupBy("country").agg(F.count("*").alias("members"))
    members = members.withColumn("everyone", F.sum("members").over(Window.partitionBy()))  # one row per country
    # Only the words of members with several bios can repeat; all other uses are counted before they are shuffled.
    several = bios.where(F.col("bios") > 1).select(F.col("id").alias("_id"), F.col("country").alias("_country"))
    told_apart = rows.join(several, F.col("id").eqNullSafe(F.col("_id")) & (F.col("country") == F.col("_country")), "left")
    uses = told_apart.select("country", F.when(F.col("_country").isNotNull(), F.struct("id")).alias("member"), F.explode("words").alias("word"))
    users = uses.groupBy("country", "word", "member").agg(F.count("*").alias("n")).groupBy("country", "word").agg(
        F.sum(F.when(F.col("member").isNull(), F.col("n")).otherwise(1)).alias("users")
    )
    users = users.withColumn("all_users", F.sum("users").over(Window.partitionBy("word")))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    # The surplus times the number of members is a whole number, so ties are exact.
    scaled = whole("users") * F.col("everyone").cast("decimal(19,0)") - whole("all_users") * whole("members")
    best = Window.partitionBy("country").orderBy(F.col("scaled").desc(), F.col("word"))
    return (
        users.join(members, "country")
        .withColumn("scaled", scaled)
        .where(F.col("scaled") > 0)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("country", "rank", "word", "users", (F.col("scaled").cast("double") / F.col("everyone")).alias("surplus"))
    )
