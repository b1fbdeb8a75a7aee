"""A Merkle manifest of a dataset: one hash that stands for all rows, and for each row a proof that it belongs to them.

Every row is a leaf: the hash of its columns. The leaves of each group (a language, say), ordered by id, are hashed together in runs of
eight, level by level, until one node is left, the group's subroot; the subroots are joined to the root in the same way. A row is
checked by hashing it as it is now, and going up to the root with the stored hashes of its siblings on the way. It is unchanged if
that gives the root.

The levels are stored as node rows that name their parent. A recursive query climbs from the leaves: each step joins the parents,
appends the siblings and folds the checked hash into the parent's. Leaves of one run share the way above it, so they
climb in one row, each with a hash of its own. Texts are read once, where they are stored; after that only hashes are moved.
Leaves are numbered within sorted parts of bounded size, so a group may hold any share of the rows.

Null groups come first. Null ids come first within their group, and rows equal in id are ordered by leaf; equal rows are leaves each.
A row's proof is empty if it is the only one. An empty table has no root and gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import setting

#: Nodes that are hashed together.
FAN = 8
# The tree above the groups' trees; their names are empty or begin with "=".
_TOP = "^"


def row_hash(*values: Column) -> Column:
    """SHA-256 of a row: each value as the number of its bytes, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` with their place (``pos``, from 0) within their ``tree`` and the tree's ``size``. The sorted parts are written to ``path``, so
    that every later read numbers the same ones."""
    rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()).write.parquet(path)
    parts = rows.sparkSession.read.parquet(path)
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("tree", "part").agg(F.count("*").alias("rows")).select(
        "tree", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"), F.sum("rows").over(tree).alias("size"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return parts.withColumn("place", place).join(sizes, ["tree", "part"]).withColumn("pos", F.col("first") + F.col("place")).drop("part", "first", "place")


def _runs(nodes: DataFrame, **also: Column) -> DataFrame:
    """The next level: every ``FAN`` consecutive nodes of a tree become one, unless the tree has only one left."""
    members = F.sort_array(F.collect_list(F.struct("pos", "hash", *(c.alias(k) for k, c in also.items()))))
    grouped = nodes.groupBy("tree", F.floor(F.col("pos") / FAN).alias("pos"), "size").agg(members.alias("members"))
    hashes = F.col("members.hash")
    return grouped.select("tree", "pos", F.ceil(F.col("size") / FAN).alias("size"), hashes.alias("children"),
                          F.when(F.col("size") == 1, hashes[0]).otherwise(F.sha2(F.array_join(hashes, ""), 256)).alias("hash"),
                          *(["members"] if also else []))


def _levels(spark: SparkSession, first: DataFrame, path: str) -> int:
    """Write the levels above ``first`` until every tree has one node; return how many there are."""
    size, level, nodes = first.agg(F.max("size")).first()[0] or 0, 0, first
    while size > 1:
        level += 1
        _runs(nodes.where("size > 1")).write.parquet(f"{path}/level={level}")
        nodes, size = spark.read.parquet(f"{path}/level={level}"), -(-size // FAN)
    return level


def build_manifest(leaves: DataFrame, folder: str) -> None:
    """Write the manifest of ``leaves`` (``id``, ``group``, ``leaf``: the row's hash, ``now``: its hash as it is to be checked) to the new
    folder ``folder``: ``runs`` of leaves and the ``nodes`` above them."""
    spark = leaves.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))
    leaves.select(tree.alias("tree"), "id", F.col("leaf").alias("hash"), "now").write.parquet(f"{folder}/leaves")
    numbered = _numbered(spark.read.parquet(f"{folder}/leaves"), ["id", "hash"], f"{folder}/sorted")
    _runs(numbered, id=F.col("id"), now=F.col("now")).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    columns = ["tree", "pos", "size", "hash", "children", "level"]
    levels = _levels(spark, first, f"{folder}/groups")
    inner = first.withColumn("level", F.lit(0)).select(*columns)
    if levels:
        inner = inner.unionByName(spark.read.parquet(f"{folder}/groups").select(*columns))
    tops = _numbered(inner.where("size = 1").select(F.lit(_TOP).alias("tree"), F.col("tree").alias("name"), "hash"), ["name"], f"{folder}/subroots")
    tops.write.parquet(f"{folder}/tops")
    tops = spark.read.parquet(f"{folder}/tops")
    nodes = inner.where("level > 0")
    if _levels(spark, tops, f"{folder}/top"):
        nodes = nodes.unionByName(spark.read.parquet(f"{folder}/top").select(*columns))
    _linked(nodes, tops).drop("pos", "size", "level", "tree").write.parquet(f"{folder}/nodes")
    _linked(first.withColumn("level", F.lit(0)), tops).drop("pos", "size", "level", "tree", "children", "id").write.parquet(f"{folder}/runs")


def _linked(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """``nodes`` with their ``id``, that of their ``parent`` (null for the root), their ``slot`` in it, and whether they are a ``subroot``."""
    def name(tree: Column, level: Column, pos: Column) -> Column:
        return F.concat_ws(":", level.cast("string"), pos.cast("string"), tree)

    subroot = (F.col("size") == 1) & (F.col("tree") != _TOP)
    # Only subroots need their place in the tree above, one row of each group.
    places = tops.select(F.col("name").alias("tree"), F.lit(1).cast("long").alias("size"), F.col("pos").alias("place"), F.col("size").alias("trees"))
    below = nodes.where(~subroot).withColumns({"place": F.lit(None).cast("long"), "trees": F.lit(None).cast("long")})
    both = below.unionByName(nodes.where(subroot).join(places, ["tree", "size"]))
    parent = (F.when(F.col("size") > 1, name(F.col("tree"), F.col("level") + 1, F.floor(F.col("pos") / FAN)))
              .when(F.col("trees") > 1, name(F.lit(_TOP), F.lit(1), F.floor(F.col("place") / FAN))))
    return both.withColumns({"id": name(F.col("tree"), F.col("level"), F.col("pos")), "parent": parent,
                             "slot": F.coalesce("place", "pos") % FAN, "subroot": subroot}).drop("place", "trees")


CLIMB_SQL = """
WITH RECURSIVE climb AS (
    SELECT members, now, '' AS path, hash, CASE WHEN subroot THEN hash END AS subroot, parent, slot FROM {runs}
    UNION ALL
    SELECT members, transform(now, h -> sha2(concat(array_join(slice(n.children, 1, c.slot), ''), h,
                                                    array_join(slice(n.children, c.slot + 2, size(n.children)), '')), 256)),
           concat(path, array_join(slice(n.children, 1, c.slot), ''), array_join(slice(n.children, c.slot + 2, size(n.children)), '')),
           n.hash, coalesce(c.subroot, CASE WHEN n.subroot THEN n.hash END), n.parent, n.slot
    FROM climb c JOIN {nodes} n ON c.parent = n.id)
SELECT members, now, path, hash AS root, subroot FROM climb WHERE parent IS NULL
"""


def check_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """One row per leaf of the manifest in ``folder``: ``id``, ``leaf``, ``subroot``, ``root``, ``proof`` (the siblings' hashes on the way
    up, one after the other), ``folded_root`` (from the hash to be checked) and ``verified``. The climb is written to ``folder``."""
    # The first step is done within each run, where every leaf has siblings of its own. A group's only leaf is its subroot.
    others = "array_join(transform(filter(members, m -> m.pos != x.pos), m -> m.hash), '')"
    folded = F.expr("transform(members, x -> sha2(array_join(transform(members, m -> if(m.pos = x.pos, x.now, m.hash)), ''), 256))")
    runs = spark.read.parquet(f"{folder}/runs")
    runs = runs.withColumn("now", F.when(F.col("hash") == F.col("members.hash")[0], F.col("members.now")).otherwise(folded))
    # The recursion's result has as many parts as its start, though it holds the rows of all steps, so the start is cut into small ones.
    with setting(spark, "spark.sql.cteRecursionRowLimit", "-1"), setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m"):
        spark.sql(CLIMB_SQL, runs=runs, nodes=spark.read.parquet(f"{folder}/nodes")).write.parquet(f"{folder}/climbed")
    climbed = spark.read.parquet(f"{folder}/climbed")
    proofs = F.expr(f"transform(members, (x, i) -> named_struct('id', x.id, 'leaf', x.hash, 'proof', concat({others}, path), 'folded', now[i]))")
    return (climbed.select("subroot", "root", F.explode(proofs).alias("leaf"))
            .select("leaf.id", "leaf.leaf", "subroot", "root", "leaf.proof", F.col("leaf.folded").alias("folded_root"),
                    (F.col("leaf.folded") == F.col("root")).alias("verified")))
