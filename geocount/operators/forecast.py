"""Forecast each country's new members by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocount.functions.time import utc_date
from geocount.operators.population import profiles_since
from geocount.operators.reports import matched_only


def signup_forecast(members: DataFrame, rules=None) -> DataFrame:
    """New members per country and month: the last twelve full months and the next twelve.

    ``actual`` is null for months to come.  Each ``forecast`` uses only the months
    before its own twelve, so those of the past show what the method was worth.

    Months are grouped into years that end with the last full month.  Four simple
    forecasts of a year compete: the monthly mean of one or two years before it,
    that mean continued along its trend, and the mean of the same month in both
    years.  Each country takes the one with the smallest absolute errors a year earlier.
    """
    number = lambda day: F.year(day) * 12 + F.month(day) - 1
    end = members.agg(number(utc_date(F.max("creation_date"))) - 1).scalar()
    since = number(utc_date("joined")) - end - 1  # months since the last full one, from 0
    signups = (
        matched_only(profiles_since(members, ["location"]), rules)
        .groupBy("country", since.alias("since")).agg(F.count("*").alias("n"))
        .where("since < 0")
        .select("country", F.floor(F.col("since") / 12).cast("int").alias("year"), F.pmod("since", F.lit(12)).alias("month"), "n")
    )
    # A row for each month of the four years that forecasts need and of the next one, with or without signups.
    grid = signups.select("country").distinct().select("country", F.explode(F.sequence(F.lit(-4), F.lit(0))).alias("year"))
    grid = grid.withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(11))))
    months = grid.join(signups, ["country", "year", "month"], "left").fillna(0, ["n"])

    whole_year, by_year = Window.partitionBy("country", "year"), Window.partitionBy("country", "month").orderBy("year")
    before = lambda c, years=1: F.lag(c, years).over(by_year)
    months = months.withColumn("total", F.sum("n").over(whole_year)).withColumns(
        {"last": before("total") / 12, "older": before("total", 2) / 12, "same_month": (before("n") + before("n", 2)) / 2}
    )
    rivals = [
        (F.col("last") + F.col("older")) / 2, F.col("last"), F.greatest(2 * F.col("last") - F.col("older"), F.lit(0.0)), F.col("same_month")
    ]
    months = months.withColumns({f"rival{i}": rival for i, rival in enumerate(rivals)})
    months = months.withColumns({f"error{i}": F.sum(F.abs(F.col("n") - F.col(f"rival{i}"))).over(whole_year) for i in range(len(rivals))})
    tried = [
        F.struct(F.round(before(f"error{i}"), 6).alias("error"), F.lit(i).alias("order"), F.col(f"rival{i}").alias("forecast"))
        for i in range(len(rivals))
    ]
    first = F.make_date(F.lit(1970), F.lit(1), F.lit(1))
    at = F.lit(1) + F.col("year") * 12 + F.col("month") + end - 1970 * 12
    return (
        months.withColumn("best", F.array_min(F.array(*tried))).where("year >= -1")
        .select(
            "country", F.add_months(first, at).alias("month"), F.when(F.col("year") < 0, F.col("n")).alias("actual"),
            F.col("best.forecast").alias("forecast"),
        )
    )
