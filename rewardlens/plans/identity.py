"""Member records that belong to one person, by phone and name alone.

One person may sit in the member records under several member ids.  Records are linked by
an equal phone number, or by an equal home club and names that differ in one character at
most.  Records linked directly or through others form a person.

No two names are compared with each other.  Names that differ by one replacement are equal
once that place is masked; a name with one character more is equal to the other once that
character is left out.  So the masked and shortened forms are grouped, and a group's
names linked to one of them.  Only names that share a half with another name of their club
get such forms: one edit leaves one half as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardlens.functions import profile_missing
from rewardlens.operators.dedup import dedup_first, drop_internal
from rewardlens.operators.graph import component_labels
from rewardlens.plans.cleaning import SPECS, convert
from rewardlens.session import use_utc
from rewardlens.sources.bronze import load_bronze

SHORTEST_NAME = 12     # shorter names are too common to tell people apart


def _hub_links(records: DataFrame, keys: list[str], hub) -> DataFrame:
    """``src, dst``: every record's ``id`` and the hub of its group; groups without one or of one record have none."""
    hubs = records.groupBy(*keys).agg(hub.alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1 and hub is not null").drop("n")
    return records.join(hubs, keys).where("id <> hub").select(F.col("id").alias("src"), F.col("hub").alias("dst"))


def _sharing_a_half(names: DataFrame) -> DataFrame:
    """Names that begin or end with the same half as another name of their club and about their length.

    Halves are compared by a hash; an equal hash of other halves only lets a name through.
    """
    n, name = F.length("name"), F.col("name")
    halves = []
    for longer in (n, n + 1):                   # the length of the longer name of a pair
        front = F.floor(longer / 2).cast("int")
        halves += [F.xxhash64("club", longer, F.lit("front"), F.left(name, front)),
                   F.xxhash64("club", longer, F.lit("back"), F.right(name, longer - front))]
    pieces = names.select("id", F.explode(F.array(*halves)).alias("half"))
    shared = pieces.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return names.join(pieces.join(shared, "half", "left_semi").select("id").distinct(), "id", "left_semi")


def name_links(names: DataFrame) -> DataFrame:
    """``src, dst`` ids that link all names of a club within one insertion, deletion or replacement.

    ``names`` holds ``club, name, id``, each name of a club once.  So only as many names
    share a form as there are characters to put in its place, and each form moves once.
    """
    place = F.col("place")                      # 0 leaves the name whole
    before, after = F.left("name", place - 1), F.substring(F.col("name"), place + 1, F.length("name"))

    def digest(kind: str, *parts) -> Column:
        return F.unhex(F.left(F.sha2(F.concat_ws("\0", F.length("club"), "club", F.lit(kind), F.concat(*parts)), 256), F.lit(32)))

    forms = F.array(F.struct(digest("masked", before, F.lit("\0"), after).alias("form"), F.lit(True).alias("heads")),
                    F.struct(digest("shorter", before, after).alias("form"), (place == 0).alias("heads")))
    edited = _sharing_a_half(names).withColumn("place", F.explode(F.sequence(F.lit(0), F.length("name")))).select("id", F.inline(forms))
    hub = F.min(F.when(F.col("heads"), F.col("id"))).over(Window.partitionBy("form"))
    return edited.withColumn("hub", hub).where("id <> hub").select(F.col("id").alias("src"), F.col("hub").alias("dst")).distinct()


def person_groups(records: DataFrame) -> DataFrame:
    """``id, user_id, person_id, user_ids`` for records of ``id, user_id, phone_number, homeclub, name``.

    ``person_id`` is the smallest id among a person's records, ``user_ids`` the number of
    member ids they carry.  Nulls link nothing.
    """
    tidy = F.lower(F.regexp_replace(F.trim("name"), " +", " "))
    named = records.select(F.col("homeclub").alias("club"), tidy.alias("name"), "id").where(
        (F.length("name") >= SHORTEST_NAME) & F.col("club").isNotNull())
    phones = _hub_links(records.where("phone_number is not null").select("phone_number", "id"), ["phone_number"], F.min("id"))
    links = phones.union(_hub_links(named, ["club", "name"], F.min("id"))).union(
        name_links(named.groupBy("club", "name").agg(F.min("id").alias("id"))))
    labels = component_labels(links)
    people = records.join(labels, records["id"] == labels["node"], "left").select("id", "user_id", F.coalesce("label", "id").alias("person_id"))
    members = people.groupBy("person_id").agg(F.count_distinct("user_id").alias("user_ids"))
    return people.join(members.withColumnRenamed("person_id", "person"), F.col("person_id").eqNullSafe(F.col("person"))).drop("person")


def member_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every member record with the person it belongs to and how many member ids that person has."""
    use_utc(spark)
    records = drop_internal(dedup_first(convert(load_bronze(spark, folder, names=("user_logs",))["user_logs"], SPECS["user_logs"]), "id"))
    present = {c: F.when(~profile_missing(c), F.col(c)) for c in ("user_id", "phone_number", "homeclub", "name")}
    return person_groups(records.withColumns(present).select("id", *present))


# DuckDB statement: every pair of records of a club is compared.
MEMBER_IDENTITY_GROUPS_SQL = """WITH RECURSIVE
first AS (SELECT * FROM user_logs QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1),
people AS (SELECT CAST(id AS BIGINT) AS id, CASE WHEN lower(user_id) NOT IN ('', 'null') THEN user_id END AS user_id,
  CASE WHEN lower(phone_number) NOT IN ('', 'null') THEN phone_number END AS phone,
  CASE WHEN lower(homeclub) NOT IN ('', 'null') THEN homeclub END AS club,
  CASE WHEN lower(name) NOT IN ('', 'null') THEN lower(regexp_replace(trim(name), ' +', ' ', 'g')) END AS name FROM first),
named AS (SELECT club, name, min(id) AS id FROM people WHERE length(name) >= 12 AND club IS NOT NULL GROUP BY ALL),
links AS (
  SELECT id AS a, min(id) OVER (PARTITION BY phone) AS b FROM people WHERE phone IS NOT NULL
  UNION SELECT p.id, n.id FROM people p JOIN named n USING (club, name)
  UNION SELECT x.id, y.id FROM named x JOIN named y ON x.club = y.club AND x.id < y.id
    AND abs(length(x.name) - length(y.name)) <= 1 AND levenshtein(x.name, y.name) <= 1),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(a, b) AS (SELECT id, id FROM people UNION SELECT r.a, l.b FROM reach r JOIN both_ways l ON r.b = l.a),
persons AS (SELECT a AS id, min(b) AS person_id FROM reach GROUP BY a),
members AS (SELECT person_id, count(DISTINCT user_id) AS user_ids FROM persons JOIN people USING (id) GROUP BY person_id)
SELECT id, user_id, person_id, user_ids FROM people JOIN persons USING (id) JOIN members USING (person_id)"""
