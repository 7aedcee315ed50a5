"""Accounts held in foreign currency: their month-end close and their market risk.

Each account is kept in the currency of one series. ``units`` names the accounts: it maps
each series code to the units of the currency that the series quotes (100 for the yen).

Payments are summed per account and day first. What follows is bounded by the calendar,
however many payments there are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.plans.valuation import day_rates, rates_in_force
from ratelake.sources.storage import stored

SCENARIOS = 250


def unit_rates(silver: DataFrame, units: Mapping[str, int]) -> DataFrame:
    """Per account and day, the price of one unit of its currency; zero, negative and
    infinite rates are no observations."""
    usable = silver.where(F.col("series_code").isin(list(units)) & (F.col("value") > 0) & (F.col("value") < float("inf")))
    unit = F.create_map(*[F.lit(x) for pair in units.items() for x in pair])[F.col("series_code")]
    return day_rates(usable).withColumn("value", F.col("value") / unit)


def revaluation(payments: DataFrame, rates: DataFrame, units: Mapping[str, int]) -> DataFrame:
    """The close of every account and month, from the earliest to the latest payment of any account.

    ``payments`` has ``series_code``, ``day`` and ``amount``, negative for money paid out;
    ``rates`` come from ``unit_rates``.
    Those without a day or a finite amount are left out. ``gain`` is the part of the change in
    local worth that comes from exchange rates and not from payments. What needs a rate from
    before the first observation is NULL. Amounts are rounded to two places at the end.
    """
    usable = payments.where(F.col("series_code").isin(list(units)) & F.col("day").isNotNull() & (F.abs("amount") < float("inf")))
    # Stored, as three steps need it and all payments would be read for each.
    daily = stored(usable.groupBy("series_code", "day").agg(F.sum("amount").alias("amount")), "payments")
    month = F.trunc("day", "month")
    months = daily.agg(F.min(month).alias("first"), F.max(month).alias("last")).select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")
    )
    closes = months.select(F.explode(F.array(*map(F.lit, units))).alias("series_code"), F.last_day("month").alias("day"))
    # Month-ends are rows without an amount, so one search finds the rates of both.
    days = daily.unionByName(closes, allowMissingColumns=True)
    rated = days.join(rates_in_force(days, rates), ["series_code", "day"], "left")
    unpriced = F.count_if(F.col("amount").isNotNull() & F.col("rate").isNull()) > 0
    monthly = rated.groupBy("series_code", month.alias("month")).agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("paid"),
        F.max(F.when(F.col("amount").isNull(), F.col("rate"))).alias("rate"),
        F.when(~unpriced, F.coalesce(F.sum(F.col("amount") * F.col("rate")), F.lit(0.0))).alias("flows_local"),
    )
    in_order = Window.partitionBy("series_code").orderBy("month")
    closed = monthly.withColumn("balance", F.sum("paid").over(in_order)).withColumn("balance_local", F.col("balance") * F.col("rate"))
    gain = F.col("balance_local") - F.lag("balance_local", 1, 0.0).over(in_order) - F.col("flows_local")
    return closed.withColumn("gain", gain).select(
        "series_code",
        "month",
        F.round("balance", 2).alias("balance"),
        "rate",
        *(F.round(c, 2).alias(c) for c in ("balance_local", "flows_local", "gain")),
    )


def rate_moves(rates: DataFrame, units: Mapping[str, int]) -> DataFrame:
    """Each account's return from one rate day to the next, numbered from 1 over time.

    A rate day is one on which any account's currency is quoted, once all have been. A
    currency that is not quoted anew has a return of 0.
    """
    days = rates.select(F.col("obs_date").alias("day")).distinct()
    asked = days.select("day", F.explode(F.array(*map(F.lit, units))).alias("series_code"))
    quoted = F.count("rate").over(Window.partitionBy("day"))
    known = rates_in_force(asked, rates).withColumn("_quoted", quoted).where(F.col("_quoted") == len(units))
    in_order = Window.partitionBy("series_code").orderBy("day")
    return known.select(
        "series_code",
        "day",
        (F.row_number().over(in_order) - 1).alias("move"),
        (F.col("rate") / F.lag("rate").over(in_order) - 1).alias("return"),
    ).where("move > 0")


def value_at_risk(closes: DataFrame, rates: DataFrame, units: Mapping[str, int], scenarios: int = SCENARIOS) -> DataFrame:
    """Per month of ``closes`` (from ``revaluation``), what its positions would have lost in each
    of the last ``scenarios`` moves: their number, the loss that 99 percent of them do not
    exceed, and the worst. Without moves, or with a position of unknown worth, both are NULL.
    """
    moves = stored(rate_moves(rates, units), "moves")
    latest = moves.groupBy("series_code", F.trunc("day", "month").alias("month")).agg(F.max("move").alias("latest"))
    so_far = Window.partitionBy("series_code").orderBy("month")
    held = (
        closes.select("series_code", "month", "balance_local", F.lit(True).alias("_held"))
        .join(latest, ["series_code", "month"], "full")
        .withColumn("latest", F.max("latest").over(so_far))
        .where("_held")
    )
    recent = F.sequence(F.greatest(F.lit(1), F.col("latest") - (scenarios - 1)), "latest")
    played = held.withColumn("move", F.explode_outer(recent)).join(moves.drop("day"), ["series_code", "move"], "left")
    loss = F.when(F.count("balance_local") == len(units), -F.sum(F.col("balance_local") * F.col("return")))
    losses = played.groupBy("month", "move").agg(loss.alias("loss"))
    # At most ``scenarios`` losses per month, so the list is short.
    months = losses.groupBy("month").agg(F.count("move").alias("scenarios"), F.sort_array(F.collect_list("loss"), asc=False).alias("_losses"))
    return months.select(
        "month",
        "scenarios",
        F.get("_losses", F.floor(F.col("scenarios") / 100).cast("int")).alias("var_99"),
        F.get("_losses", F.lit(0)).alias("worst_loss"),
    )
