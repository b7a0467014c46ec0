"""Claim reserves by the chain-ladder method.

Claims are grouped by the quarter of their claim date, their origin.  How the approved amounts of
older origins grew from one age to the next tells how much is still to come on younger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEVER_UPDATED = -1  # a version without update time is older than any other


def _quarter(day: Column) -> Column:
    """Quarters since the year 0."""
    return F.year(day) * 4 + F.quarter(day) - 1


def approval_steps(claim_loads: DataFrame, valuation: int) -> DataFrame:
    """``claim_id, origin, age, change, is_first``: by how much a claim's approved amount changed
    when its origin was ``age`` quarters old.  Each claim has at least one row, and one that is first.

    Only the last version within a quarter matters, so versions are first reduced to these by a
    grouped maximum.  What is then gathered per claim is bounded by the number of quarters.
    """
    updated = F.coalesce(_quarter(F.col("updated_at")), F.lit(NEVER_UPDATED))
    version = F.struct("updated_at", "load_id", "line_no", "claim_date",
                       F.coalesce("amount_approved", F.lit(0)).cast("decimal(12,2)").alias("amount"))
    by_quarter = (claim_loads.withColumn("quarter", updated).where(F.col("quarter") <= valuation)
                  .groupBy("claim_id", "quarter").agg(F.max(version).alias("v")))
    claims = (by_quarter.groupBy("claim_id")
              .agg(F.array_sort(F.collect_list(F.struct("quarter", "v.claim_date", "v.amount"))).alias("versions"))
              .withColumn("origin", _quarter(F.element_at("versions", -1)["claim_date"]))
              .where(F.col("origin") <= valuation))
    nothing = F.lit(0).cast("decimal(12,2)")
    steps = F.transform("versions", lambda v, i: F.struct(
        v["quarter"].alias("quarter"), (v["amount"] - F.coalesce(F.get("versions", i - 1)["amount"], nothing)).alias("change")))
    return (claims.select("claim_id", "origin", F.posexplode(steps).alias("version", "s"))
            .select("claim_id", "origin", F.greatest(F.col("s.quarter") - F.col("origin"), F.lit(0)).alias("age"),
                    "s.change", (F.col("version") == 0).alias("is_first")))


def claim_reserves(claim_loads: DataFrame, year: int, quarter: int) -> DataFrame:
    """Approved, expected final and outstanding amount per origin, valued at the end of a quarter."""
    valuation = year * 4 + quarter - 1
    steps = (approval_steps(claim_loads, valuation).groupBy("origin", "age")
             .agg(F.sum("change").alias("change"), F.count_if("is_first").alias("new_claims")))
    # From here on there is one row per origin and age, whatever the number of claims.
    ages = F.explode(F.sequence(F.lit(0), F.lit(valuation) - F.col("origin"))).alias("age")
    so_far = Window.partitionBy("origin").orderBy("age")
    triangle = (steps.select("origin").distinct().select("origin", ages).join(steps, ["origin", "age"], "left")
                .withColumns({"approved": F.sum(F.coalesce("change", F.lit(0))).over(so_far),
                              "claims": F.sum(F.coalesce("new_claims", F.lit(0))).over(so_far)})
                .withColumn("next", F.lead("approved").over(so_far)))
    start, end = (F.sum(F.when(F.col("next").isNotNull(), F.col(c))).cast("double") for c in ("approved", "next"))
    factors = (triangle.groupBy("age").agg(F.when(start != 0, end / start).otherwise(1.0).alias("factor"))
               .agg(F.array_sort(F.collect_list(F.struct("age", "factor")))))
    to_come = F.filter("factors", lambda f: f["age"] >= F.col("age"))
    approved = F.col("approved").cast("double")
    first_day = F.make_date(F.floor(F.col("origin") / 4).cast("int"), F.col("origin") % 4 * 3 + 1, F.lit(1))
    return (triangle.where(F.col("age") == valuation - F.col("origin")).withColumn("factors", factors.scalar())
            .withColumn("ultimate_amount", F.aggregate(to_come, approved, lambda total, f: total * f["factor"]))
            .select(first_day.alias("origin_quarter"), "claims", F.col("approved").cast("decimal(22,2)").alias("approved_amount"),
                    "ultimate_amount", F.round(F.col("ultimate_amount") - approved, 2).cast("decimal(22,2)").alias("reserve")))
