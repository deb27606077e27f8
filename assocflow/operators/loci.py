"""Thinning associations to one lead per locus, in rounds of local winners.

Positions are dealt into tiles as wide as the distance that separates two leads.  A tile holds at
most one lead, and the rows that could overrule its best row lie in the tile itself or in the two
beside it.  In every round the rows that beat all others within reach become leads, and the rows
around them leave.  Nothing is ever brought together for more than one tile, so a trait with very
many associations spreads over the cluster like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assocflow.workdir import cut_lineage

_TILE = ["group", "tile"]


def _around(rows: DataFrame, *offsets: int) -> DataFrame:
    """Each row once for every tile at the given offsets from its own."""
    return rows.withColumn("tile", F.explode(F.array(*[F.col("tile") + o for o in offsets])))


def thin(rows: DataFrame, group: list[str], position: str, priority: Column, distance: int) -> DataFrame:
    """The leads of ``rows``, each with the struct ``lead`` (group, position, priority) and ``members``.

    Rows of a ``group`` are taken from the highest ``priority`` down; the priority must differ
    between rows of one group.  A row becomes a lead unless an earlier lead lies at most
    ``distance`` away.  ``members`` counts the lead and the rows that belong to it: those that it
    kept from becoming leads, each counted with its earliest such lead.

    A row can only be a lead if it is the best at its position, so positions are aggregated
    first.  The number of rounds is that of the longest chain in which each row waits for a better
    neighbour, usually a handful.
    """
    places = rows.groupBy(F.struct(*group).alias("group"), F.col(position).alias("position")).agg(
        F.max(priority).alias("priority"), F.count("*").alias("rows")
    )
    places = cut_lineage(places.withColumn("tile", F.floor(F.col("position") / distance)), "places")
    leads, open_places = None, places.drop("rows")
    while not open_places.isEmpty():
        best = open_places.groupBy(*_TILE).agg(F.max(F.struct("priority", "position")).alias("best")).select(*_TILE, "best.*")
        beside = _around(best.withColumn("home", F.col("tile")), -1, 1).alias("b")
        better = (F.abs(F.col("o.position") - F.col("b.position")) <= distance) & (F.col("o.priority") > F.col("b.priority"))
        same_tile = (F.col("o.group") == F.col("b.group")) & (F.col("o.tile") == F.col("b.tile"))
        beaten = open_places.alias("o").join(beside, same_tile & better).select("b.group", F.col("home").alias("tile"))
        won = cut_lineage(best.join(beaten, _TILE, "left_anti"), "leads")
        leads = won if leads is None else leads.union(won)
        near = F.abs(F.col("o.position") - F.col("b.position")) <= distance
        open_places = open_places.alias("o").join(_around(won, -1, 0, 1).alias("b"), same_tile & near, "left_anti")
        open_places = cut_lineage(open_places, "open-places")
    if leads is None:
        leads = places.select(*_TILE, "priority", "position")
    lead = F.struct(F.col("b.priority").alias("priority"), F.col("b.position").alias("position"))
    owned = (
        places.alias("o")
        .join(_around(leads, -1, 0, 1).alias("b"), _TILE)
        .where(F.abs(F.col("o.position") - F.col("b.position")) <= distance)
        .groupBy("group", F.col("o.position").alias("position"))
        .agg(F.max(lead).alias("lead"), F.first("rows").alias("rows"))
    )
    return owned.groupBy("group", "lead").agg(F.sum("rows").alias("members")).select("group.*", "lead.*", "members")
