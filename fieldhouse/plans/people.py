"""One person behind the records of several providers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse.functions.names import name_form
from fieldhouse.operators.groups import linked_groups


def link_player_records(players: DataFrame) -> DataFrame:
    """The person behind each player record: ``player_id, person_id``, the smallest player_id of the linked records.

    Records of one provider id belong together. So do records equal in name and position, whatever the case, accents,
    padding and generation suffix of the name. A name and position that one provider lists under two ids stands for
    namesakes and links nothing. Links carry on through other records; a record without a provider id has none.
    """
    known = players.where(F.col("source").isNotNull() & F.col("source_id").isNotNull())
    ids = known.groupBy("source", "source_id").agg(F.min("player_id").alias("node"))
    position = F.upper(F.regexp_replace("position", r"(?U)^\s+|\s+$", ""))
    named = (known.select("source", "source_id", name_form("name").alias("name"), position.alias("position"))
             .where("name <> '' and position <> ''").distinct().join(ids, ["source", "source_id"]))
    # With one id per source, a group has no more members than there are providers.
    links = (named.groupBy("name", "position")
             .agg(F.count("*").alias("ids"), F.countDistinct("source").alias("sources"), F.min("node").alias("b"))
             .where("ids = sources and ids > 1").join(named, ["name", "position"])
             .where("node <> b").select(F.col("node").alias("a"), "b"))
    people = ids.join(linked_groups(links), "node", "left").select("source", "source_id", F.coalesce("root", "node").alias("person_id"))
    return (players.select("player_id", "source", "source_id").join(people, ["source", "source_id"], "left")
            .select("player_id", F.coalesce("person_id", "player_id").alias("person_id")))
