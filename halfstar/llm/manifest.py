"""A Merkle tree over a table: one hash stands for all rows, and each row gets a short proof that it belongs to them.

Rows become leaves, in a tree for each group of rows. The roots of these trees are the leaves of one more tree. Every
parent is the hash of up to eight consecutive children. Proofs come from pointer jumping: each node knows its siblings
on the way to some ancestor, and joining the nodes with themselves doubles that way until it ends at the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import stored

DIGEST = 64     # characters of a digest in hexadecimal
NODE = ["tree", "level", "place"]
TOP = -1        # the tree over the trees
PATH = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of the values: each as the number of its UTF-8 bytes, a colon and the value, or ``-`` if null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(v.isNull(), F.lit("-")).otherwise(
        F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values]), 256)


def _numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``number``, the place of each row in the order, from 0. No task sorts more than its range of the order."""
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_place", F.monotonically_increasing_id()), name)
    part = F.shiftright("_place", 33)  # the upper bits number the partitions, the lower ones the rows in each
    counts = {r[0]: r[1] for r in placed.groupBy(part).count().collect()}  # one row for each partition
    starts = [0]
    for p in range(max(counts, default=0)):
        starts.append(starts[-1] + counts.get(p, 0))
    start = F.array(*[F.lit(n).cast("long") for n in starts])
    return placed.withColumn("number", F.get(start, part.cast("int")) + F.col("_place").bitwiseAND((1 << 33) - 1)).drop("_place")


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The parents of the nodes, with the digests of their children; ``width`` is the number of nodes in the level."""
    children = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda c: c.digest), "")
    up = nodes.where(F.col("width") > 1).groupBy(
        "tree", (F.col("level") + 1).alias("level"), F.floor(F.col("place") / fanout).alias("place"),
        F.ceil(F.col("width") / fanout).alias("width")).agg(children.alias("children"))
    return up.withColumn("digest", F.sha2("children", 256))


def _grown(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels above the leaves, each stored."""
    levels, width = [], leaves.agg(F.max("width")).first()[0] or 0
    while width > 1:
        levels.append(stored(_parents(levels[-1] if levels else leaves, fanout), "tree-level"))
        width = -(-width // fanout)
    return levels


def _siblings(children: str, place: Column) -> Column:
    """A path of one step: the digests before and after the child at ``place``."""
    text = F.col(children)
    return F.array(F.struct(F.substring(text, F.lit(1), place * DIGEST).alias("before"),
                            F.substring(text, (place + 1) * DIGEST + 1, F.length(text)).alias("after")))


def _jumped(pointers: DataFrame, root: tuple[int, int, int], steps: int) -> DataFrame:
    """Paths from all inner nodes to the root. ``pointers`` lead one step up, and no node is more than ``steps`` below."""
    at_root = (F.col("to.tree") == root[0]) & (F.col("to.level") == root[1])
    distance = 1
    while distance < steps:
        # A node that others reach by ``distance`` steps has that many levels below it, unless it tops a short tree.
        upper = pointers.where((F.col("node.level") >= distance) | (F.col("node.tree") == TOP) | F.col("tops")).select(
            F.col("node").alias("to"), F.col("to").alias("next"), F.col("path").alias("more"))
        jumped = pointers.where(~at_root).join(upper, "to").select(
            "node", F.col("next").alias("to"), F.concat("path", "more").alias("path"), "tops")
        pointers = stored(pointers.where(at_root).select(*jumped.columns).unionByName(jumped), "tree-paths")
        distance *= 2
    return pointers


def add_proofs(rows: DataFrame, leaf: str = "leaf", group_col: str = "lang", id_col: str = "doc_id", fanout: int = 8) -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` (of all rows) and ``proof`` to rows whose digests are in ``leaf``.

    Within a group, leaves ascend by id, nulls first; equal ids follow in the order of their digests, and equal rows
    are leaves of their own. While a level has several nodes, each run of ``fanout`` (the last may be shorter, even
    one) has the hash of its digests as parent. The groups' roots, in the bytewise order of the groups with null first,
    grow to ``root`` in the same way. ``proof`` lists for each level the digests before and after the node, from the
    leaf up, and ``folded`` leads from a leaf and its proof to the root.

    Other columns of ``rows`` stay, but those named like the added ones are replaced. An empty table gives an empty
    result.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    row = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{group_col}`").alias("group"),
                      F.col(f"`{id_col}`").alias("id"), F.col(f"`{leaf}`").alias("digest"))
    row = stored(row.withColumn("copy", F.monotonically_increasing_id()), "leaves")  # spreads equal rows
    order = [F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("digest"), F.col("copy")]
    numbered = _numbered(row, order, "leaves")
    groups = numbered.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("width"))
    trees = stored(_numbered(groups, [F.col("group").asc_nulls_first()], "groups")
                   .select(F.col("group").alias("of"), "first", "width", F.col("number").alias("tree")), "groups")
    leaves = numbered.join(trees, F.col("group").eqNullSafe(F.col("of"))).select(
        "row", "digest", "tree", F.lit(0).alias("level"), (F.col("number") - F.col("first")).alias("place"), "width")

    levels = _grown(leaves.drop("row"), fanout)
    lone = leaves.where("width = 1").select(*NODE, "width", F.lit(None).cast("string").alias("children"), "digest")
    inner = lone
    for level in levels:
        inner = inner.unionByName(level)
    tops = stored(inner.where("width = 1").select(*NODE, "digest"), "subroots")
    n_trees = trees.count()
    upper = _grown(tops.select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"),
                               F.lit(n_trees).cast("long").alias("width"), "digest"), fanout)
    root_node = (TOP, len(upper), 0)

    node, to = F.struct(*NODE).alias("node"), lambda *c: F.struct(*[x.alias(n) for x, n in zip(c, NODE)]).alias("to")
    top = F.lit(TOP).cast("long")
    # The root of a group's tree is the same node as a leaf of the upper tree: a step without siblings.
    pointers = tops.select(node, to(top, F.lit(0), F.col("tree")), F.array().cast(PATH).alias("path"), F.lit(True).alias("tops"))
    for parents in levels[1:] + upper:  # the leaves themselves are joined last
        step = parents.select("*", F.explode(F.sequence(F.lit(0), (F.length("children") / DIGEST).cast("int") - 1)).alias("k"))
        child = to(F.col("tree"), F.col("level") - 1, F.col("place") * fanout + F.col("k")).alias("node")
        pointers = pointers.unionByName(step.select(
            child, F.struct(*NODE).alias("to"), _siblings("children", F.col("k")).alias("path"), F.lit(False).alias("tops")))
    paths = _jumped(stored(pointers, "tree-paths"), root_node, len(levels) + 1 + len(upper))

    # All leaves of a run share the way from their parent on.
    runs = lone if not levels else lone.unionByName(levels[0])
    shared = (runs.select(F.struct(*NODE).alias("node"), F.col("tree").alias("run_tree"), F.col("place").alias("run"), "children")
              .join(paths.select("node", "path"), "node").drop("node"))
    subroots = tops.select(F.col("tree").alias("top_tree"), F.col("digest").alias("subroot"))
    root = (upper[-1] if upper else tops).select("digest").first()
    own = F.when(F.col("children").isNull(), F.array().cast(PATH)).otherwise(_siblings("children", (F.col("place") % fanout).cast("int")))
    return (leaves.join(shared, (F.col("tree") == F.col("run_tree")) & (F.floor(F.col("place") / fanout) == F.col("run")))
            .join(subroots, F.col("tree") == F.col("top_tree"))
            .select(*[F.col(f"row.`{c}`") for c in kept], "subroot", F.lit(root[0] if root else None).cast("string").alias("root"),
                    F.concat(own, "path").alias("proof")))


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof; it differs from the true one if the row was changed."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))


def siblings(proof: Column | str) -> Column:
    """All digests of a proof as one text, level by level."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), "")
