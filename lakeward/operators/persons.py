"""Student ids that belong to one person, linked by social security numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.operators.components import connected_components
from lakeward.session import cut_lineage


def usable_number(raw: Column) -> Column:
    """A social security number as nine digits; NULL if it is anything else or a placeholder of one digit."""
    digits = F.translate(raw, "- ", "")
    return F.when(digits.rlike(r"\A[0-9]{9}\z") & ~digits.rlike(r"\A(.)\1*\z"), digits)


def person_index(records: DataFrame) -> DataFrame:
    """The person behind each student id: identification_number, person_id and ids.

    ``records`` has identification_number and social_security_number. Ids seen with one usable number are
    one person, and links carry over. person_id is the person's least id by text, and ids their number of
    ids. Each id is linked to the least one of its number only, so a number shared by very many ids gives
    no more links than ids.
    """
    seen = cut_lineage(records.where("identification_number <> ''")
                       .select("identification_number", usable_number(F.col("social_security_number")).alias("number")).distinct())
    numbered = seen.where("number is not null")
    least = numbered.groupBy("number").agg(F.min("identification_number").alias("b"), F.count("*").alias("ids")).where("ids > 1")
    found = connected_components(numbered.join(least, "number").select(F.col("identification_number").alias("a"), "b"))
    persons = cut_lineage(seen.select("identification_number").distinct()
                          .join(found.withColumnRenamed("node", "identification_number"), "identification_number", "left")
                          .select("identification_number", F.coalesce("component", "identification_number").alias("person_id")))
    sizes = persons.groupBy("person_id").agg(F.count("*").alias("ids"))
    return persons.join(sizes, "person_id").select("identification_number", "person_id", "ids")
