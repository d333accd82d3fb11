"""Sums along a reporting line of any depth, without a list of who stands above whom.

Every node holds the sum over those less than 2, 4, 8, ... levels below it. One step adds, for all nodes
at once, what the nodes exactly that many levels below have gathered, and doubles the reach, so a chain of
a thousand levels takes ten steps. Nodes that report to each other in a loop are one node from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved


def _doubled(lines: DataFrame) -> DataFrame:
    """``node, above`` twice as many levels up; those whose line ends before that are left out."""
    return lines.join(lines.select(F.col("node").alias("_at"), F.col("above").alias("_next")), F.col("above") == F.col("_at")).select(
        "node", F.col("_next").alias("above"))


def loops(lines: DataFrame) -> DataFrame:
    """``node, loop`` for every node that is its own superior over any number of levels; ``loop`` is the smallest of them.

    ``lines`` holds ``node, above`` for every node that has a superior. Following everybody upwards, twice as far in
    each step, ends in loops only, and it has ended when the places reached become no fewer.
    """
    far, reached = saved(lines, "levels"), None
    while True:
        places = far.select("above").distinct().count()
        if places == reached or not places:
            break
        reached = places
        far = saved(_doubled(far), "levels")
    inside = lines.join(far.select(F.col("above").alias("node")).distinct(), "node", "left_semi")
    least = saved(inside.select("node", "above", F.least("node", "above").alias("loop")), "levels")
    while True:
        ahead = least.select(F.col("node").alias("_at"), F.col("above").alias("_next"), F.col("loop").alias("_loop"))
        after = saved(least.join(ahead, F.col("above") == F.col("_at")).select(
            "node", F.col("_next").alias("above"), F.least("loop", "_loop").alias("loop"), (F.col("_loop") < F.col("loop")).alias("_lower")), "levels")
        least = after.drop("_lower")
        if not after.where("_lower").limit(1).count():
            return least.select("node", "loop")


def team_sums(members: DataFrame, member: str, superior: str, sums: list[str]) -> DataFrame:
    """Every member once, with the ``sums`` columns added up over the member's whole team.

    A team is the member and everyone whose line of superiors reaches them. ``members`` holds each member
    once; a superior that is NULL or no member ends the line. All members of a loop have the same team.
    """
    given = saved(members.select(F.col(member).alias("node"), F.col(superior).alias("above"), *sums), "levels")
    types = {s: given.schema[s].dataType for s in sums}

    def added(columns: dict[str, str]) -> list:
        return [F.sum(c).cast(types[s]).alias(c) for s, c in columns.items()]

    lines = given.select("node", "above").join(given.select(F.col("node").alias("above")), "above", "left_semi").select("node", "above")
    found = loops(lines)
    named = given.join(found, "node", "left").withColumn("team", F.coalesce("loop", "node"))
    above = named.select(F.col("node").alias("above"), F.col("team").alias("_above"))
    # members of a loop report to nobody outside it
    up = named.where("loop is null").select("team", "above").join(above, "above").select("team", F.col("_above").alias("up"))
    now = saved(named.groupBy("team").agg(*added({s: s for s in sums})).join(up, "team", "left"), "levels")
    while now.where("up is not null").limit(1).count():
        gained = now.where("up is not null").groupBy(F.col("up").alias("_up")).agg(*[F.sum(s).alias(f"_{s}") for s in sums])
        farther = now.select(F.col("team").alias("_team"), F.col("up").alias("_farther"))
        now = saved(
            now.join(gained, F.col("team") == F.col("_up"), "left").join(farther, F.col("up") == F.col("_team"), "left")
            .select("team", F.col("_farther").alias("up"),
                    *[(F.col(s) + F.coalesce(f"_{s}", F.lit(0))).cast(types[s]).alias(s) for s in sums]), "levels")
    return named.select(F.col("node").alias(member), "team").join(now.drop("up"), "team").drop("team")
