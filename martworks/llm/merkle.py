"""A manifest of a dataset: one digest vouches for every row, and each row can prove that it belongs.

Rows are the leaves of one binary hash tree per group, and the groups' roots are
the leaves of a last tree whose root stands for the whole dataset.  A row's proof
is the list of siblings on its way to that root.  Proofs are found by pointer
jumping: every node starts with the sibling that leads to its parent; each round
joins a node to the ancestor its list has reached and appends that ancestor's
list, so the distance doubles and a tree of ``h`` levels takes ``log2(h)`` joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.llm.storage import stored
from martworks.operators.keys import assign_keys

# Levels raised at once, from blocks of 2 ** SPAN neighbouring nodes.
SPAN = 10


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _parent(left: Column, right: Column) -> Column:
    """Digest of a node from the digests of its children; a missing one adds nothing."""
    text = F.concat(F.coalesce(_hex(left), F.lit("")), F.coalesce(_hex(right), F.lit("")))
    return F.unhex(F.sha2(text, 256))


def leaf_digest(columns: list[str]) -> Column:
    """SHA-256 (lowercase hex) of a row: each value as its UTF-8 byte count, a colon and its text; ``-`` for null."""
    values = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _siblings(leaves: DataFrame, top: int) -> tuple[DataFrame, DataFrame]:
    """Build the trees over ``leaves`` (``tree``, ``height``, ``place``, ``digest``), the highest of ``top`` levels.

    Returns the roots (``tree``, ``digest``) and, for each leaf of a tree with
    several, its ``siblings`` from the leaf upwards (null: the node had none).
    """
    current, roots, nodes = leaves, leaves.where("height = 0").select("tree", "digest"), None
    for level in range(0, top, SPAN):
        block = F.shiftright("place", SPAN).alias("block")
        blocks = current.where(F.col("height") > level).groupBy("tree", "height", block).agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("nodes"))
        steps = F.least(F.lit(SPAN), F.col("height") - level).cast("int")

        def raised(done: Column, _: Column) -> Column:
            last = F.element_at(done, -1)
            pairs = F.sequence(F.lit(0), F.floor((F.size(last) - 1) / 2).cast("int"))
            return F.concat(done, F.array(F.transform(pairs, lambda i: _parent(F.get(last, 2 * i), F.get(last, 2 * i + 1)))))

        levels = F.aggregate(F.sequence(F.lit(1), steps), F.array(F.col("nodes.digest")), raised)
        blocks = stored(blocks.select("tree", "height", "block", levels.alias("levels")), "levels")
        below = blocks.select("tree", "block", F.posexplode(F.slice("levels", 1, F.size("levels") - 1)).alias("up", "row"))
        below = below.select("tree", "block", "up", "row", F.posexplode("row").alias("at", "digest"))
        below = below.select(
            "tree", (F.col("up") + level).alias("level"), F.expr(f"shiftleft(block, {SPAN} - up) + at").alias("place"),
            F.array(F.get("row", F.col("at").bitwiseXOR(F.lit(1)))).alias("siblings"),
        )
        nodes = below if nodes is None else nodes.union(below)
        current = blocks.select("tree", "height", F.col("block").alias("place"), F.element_at("levels", -1)[0].alias("digest"))
        roots = roots.union(current.where(F.col("height") <= level + SPAN).select("tree", "digest"))
    if nodes is None:
        return roots, leaves.select("tree", "place", F.array("digest").alias("siblings")).limit(0)
    step = 1
    while step < top:
        # only nodes whose level is a multiple of the distance are jumped to again
        nodes = stored(nodes, "paths")
        ahead = nodes.where(F.col("level") % (2 * step) == step).select(F.col("tree").alias("of"), F.col("level").alias("at"), F.col("place").alias("spot"), F.col("siblings").alias("further"))
        reached = (F.col("tree") == F.col("of")) & (F.col("level") + step == F.col("at")) & (F.shiftright("place", step) == F.col("spot"))
        nodes = nodes.where(F.col("level") % (2 * step) == 0).join(ahead, reached, "left")
        nodes = nodes.select("tree", "level", "place", F.when(F.col("further").isNull(), F.col("siblings")).otherwise(F.concat("siblings", "further")).alias("siblings"))
        step *= 2
    return roots, nodes.where("level = 0").select("tree", "place", "siblings")


def _height(leaves: Column) -> Column:
    """Levels between the leaves of a tree and its root."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0)


def folded(digest: Column, place: Column, siblings: Column) -> Column:
    """The root (binary) that a leaf's digest (binary), its place and its siblings lead to."""

    def up(node: Column, sibling: Column) -> Column:
        own, right = node["digest"], node["place"] % 2 == 1
        parent = F.when(right, _parent(sibling, own)).otherwise(_parent(own, sibling))
        return F.struct(parent.alias("digest"), F.shiftright(node["place"], 1).alias("place"))

    return F.aggregate(siblings, F.struct(digest.alias("digest"), place.alias("place")), up, lambda node: node["digest"])


def manifest(documents: DataFrame, columns: list[str], id_column: str = "doc_id", group_column: str = "lang", found: list[str] | None = None) -> DataFrame:
    """Leaf, roots and proof of every row, and whether the row as found still leads to the root.

    ``columns`` are the values that a row's digest covers.  ``found``, as many
    columns in the same order, holds the values as they were read later (default:
    the same ones).  Returns one row per input row: ``id_column``, ``leaf``,
    ``subroot`` (of its group), ``root``, ``siblings`` (binary digests from the
    leaf to the root; null where a node had none), ``proof_sha256`` (of the
    siblings), ``folded_root`` (from the found values and the siblings) and
    ``verified``.

    Within a group leaves follow the id, null first; equal ids follow their
    digests.  Groups follow the bytes of their names; null is a group and comes
    first.  Null and empty values have different digests.  A dataset of one row
    has that row's digest as root and no siblings.  An empty one gives no rows.
    Other columns are not read.
    """
    rows = documents.select(
        F.col(id_column).alias("id"), F.col(group_column).alias("of"), leaf_digest(columns).alias("leaf"), leaf_digest(found or columns).alias("found"))
    rows = assign_keys(stored(rows, "leaves"), "place", [F.col("of").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("leaf")], start=0)
    rows = stored(rows, "places")
    groups = rows.groupBy("of").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("leaves"))
    groups = stored(assign_keys(groups, "tree", [F.col("of").asc_nulls_first()], start=0).withColumn("height", _height(F.col("leaves"))), "groups")
    top, many = groups.agg(F.max("height"), F.count(F.lit(1))).first()
    rows = rows.join(groups.withColumnRenamed("of", "name"), F.col("of").eqNullSafe(F.col("name")))
    rows = rows.select("id", "leaf", "found", "tree", "height", (F.col("place") - F.col("first")).alias("place"))
    subroots, paths = _siblings(rows.select("tree", "height", "place", F.unhex("leaf").alias("digest")), top or 0)
    upper = max(many - 1, 0).bit_length()
    subroots = stored(subroots, "subroots")
    roots, upper_paths = _siblings(subroots.select(F.lit(0).alias("tree"), F.lit(upper).alias("height"), F.col("tree").alias("place"), "digest"), upper)
    root = roots.first()
    nothing = F.array().cast("array<binary>")
    groups = subroots.join(upper_paths.select(F.col("place").alias("tree"), F.col("siblings").alias("beyond")), "tree", "left")
    groups = stored(groups.select(F.col("tree").alias("group"), F.col("digest").alias("subroot"), F.coalesce("beyond", nothing).alias("beyond")), "upper")
    held = rows.join(paths, ["tree", "place"], "left").join(groups, F.col("tree") == F.col("group")).withColumn("siblings", F.coalesce("siblings", nothing))
    fold = folded(folded(F.unhex("found"), F.col("place"), F.col("siblings")), F.col("tree"), F.col("beyond"))
    held = held.select("id", "leaf", "subroot", F.concat("siblings", "beyond").alias("siblings"), _hex(fold).alias("folded_root"))
    root = F.lit(root.digest.hex() if root else None)
    proof = F.array_join(F.transform(F.array_compact("siblings"), _hex), "")
    return held.select(
        F.col("id").alias(id_column), "leaf", _hex(F.col("subroot")).alias("subroot"), root.alias("root"), "siblings",
        F.sha2(proof, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == root).alias("verified"))
