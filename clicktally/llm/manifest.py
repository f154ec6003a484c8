"""A hash tree over a dataset, so that any document can be checked against one short root hash.

Each document is a leaf. The leaves of a source, in order of ``doc_id``, form
a tree in which up to 16 neighbours have one parent; the sources' roots form a
tree in the same way. Levels are kept as text: 256 neighbours, an aligned
block, are one string of hashes written one after another. Substrings of a
fixed width hold the children of each parent, what stands before and after a
node in its substring are its siblings, and the blocks' own roots are the
leaves of the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.llm.positions import numbered
from clicktally.llm.storage import stored

FANOUT = 16
BLOCK = FANOUT * FANOUT
HEX = 64  # characters of a hash
#: What a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SIBLINGS = "array<struct<before: string, after: string>>"


def leaf_hash(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 over the fields, each written as its length in bytes, a colon and its value; a null field is a dash."""
    texts = (F.col(name).cast("string") for name in fields)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _piece(level: Column, first: Column, count: int | Column) -> Column:
    """``count`` hashes of a level, from number ``first`` on."""
    return F.substring(level, (first * HEX + 1).cast("int"), (F.lit(count) * HEX).cast("int"))


def _parents(level: Column) -> Column:
    """The level above: the hash of each run of 16 hashes."""
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (FANOUT * HEX)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(_piece(level, i * FANOUT, FANOUT), 256)), "")


def _siblings(level: Column, node: Column) -> Column:
    """The hashes before and after a node in its run of 16."""
    inside = F.pmod(node, F.lit(FANOUT))
    run = _piece(level, node - inside, FANOUT)
    return F.struct(_piece(run, F.lit(0), inside).alias("before"), _piece(run, inside + 1, FANOUT).alias("after"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of ``tree, position, size, node`` rows: two levels as strings, and the hash that the block comes to.

    ``size`` is the number of nodes of the whole level. A level of one node is the tree's root.
    """
    rows = F.array_sort(F.collect_list(F.struct("position", "node")))
    blocks = nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block")).agg(F.max("size").alias("size"), rows.alias("rows"))
    blocks = blocks.select("tree", "block", "size", F.array_join("rows.node", "").alias("low"))
    blocks = blocks.withColumn("high", F.when(F.col("size") > 1, _parents(F.col("low"))))
    top = F.when(F.col("size") > FANOUT, F.sha2("high", 256)).otherwise(F.coalesce("high", "low"))
    return blocks.withColumn("top", top)


def _path(node: Column) -> Column:
    """The siblings of a block's node on the block's two levels, so far as the tree has them."""
    low = F.when(F.col("size") > 1, _siblings(F.col("low"), node))
    high = F.when(F.col("size") > FANOUT, _siblings(F.col("high"), F.floor(node / FANOUT)))
    return F.array_compact(F.array(low, high))


def tree_paths(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash trees over ``tree, position, size, node`` rows, where ``size`` is the number of leaves of the tree.

    Returns the blocks of leaves with ``siblings``, the path from the block to
    the root, and the roots as ``tree, node``.
    """
    rounds = [stored(_blocks(leaves), "tree-blocks")]
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > BLOCK:
        nodes = rounds[-1].select("tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("node"))
        rounds.append(stored(_blocks(nodes), "tree-blocks"))
        most = -(-most // BLOCK)
    roots = rounds[-1].select("tree", F.col("top").alias("node"))
    above = rounds.pop().withColumn("siblings", F.array().cast(SIBLINGS))
    while rounds:
        inside = F.explode(F.sequence(F.lit(0), (F.length("low") / HEX).cast("int") - 1))
        paths = above.withColumn("inside", inside).select(
            F.col("tree").alias("of"), (F.col("block") * BLOCK + F.col("inside")).alias("at"), F.concat(_path(F.col("inside")), "siblings").alias("siblings")
        )
        above = rounds.pop().join(paths, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).drop("of", "at")
    return above, roots


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings come to."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _copies(docs: DataFrame, leaf: str) -> DataFrame:
    """``doc_id``, ``source``, the leaf, and a number that tells rows with one ``doc_id`` apart."""
    rows = docs.select("doc_id", "source", leaf_hash().alias(leaf))
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy(leaf)))


def verify_documents(original: DataFrame, received: DataFrame) -> DataFrame:
    """Build the manifest of ``original`` and check the documents ``received`` against it.

    Returns a row for each original document: ``doc_id``, ``leaf``, its
    source's root ``subroot``, the dataset's ``root``, ``proof_sha256`` (a
    digest of all siblings on the way to the root), ``folded_root`` (the root
    that the received document comes to with these siblings) and ``verified``,
    whether both roots are equal. A document that wasn't received has a null
    ``folded_root`` and isn't verified; received documents that aren't in the
    original are left out.

    Null fields are told from empty ones, and null sources form a source. Rows
    that repeat a ``doc_id`` are leaves of their own, in order of their hashes;
    received ones pair up with them in that order. An empty table gives an
    empty one. Columns that a leaf doesn't cover are ignored.
    """
    was, now = _copies(original, "leaf"), _copies(received, "received").select(F.col("doc_id").alias("id"), F.col("copy").alias("n"), "received")
    pairs = was.join(now, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("n")), "left").select("doc_id", "source", "leaf", "received")
    leaves = numbered(stored(pairs, "leaves"), "source", [F.col("doc_id").asc_nulls_first(), "leaf"])
    leaves = leaves.withColumnsRenamed({"source": "tree", "group_size": "size", "leaf": "node"})
    blocks, subroots = tree_paths(leaves)
    subroots = stored(subroots, "subroots")
    sources = numbered(subroots.select(F.lit("all").alias("all"), F.col("tree").alias("source"), "node"), "all", [F.col("source").asc_nulls_first()])
    tops, root = tree_paths(sources.select(F.col("all").alias("tree"), "position", F.col("group_size").alias("size"), "node"))
    inside = F.explode(F.sequence(F.lit(0), (F.length("low") / HEX).cast("int") - 1))
    tops = tops.withColumn("inside", inside).select(
        (F.col("block") * BLOCK + F.col("inside")).alias("at"), _piece(F.col("low"), F.col("inside"), 1).alias("subroot"), F.concat(_path(F.col("inside")), "siblings").alias("to_root")
    )
    tops = sources.join(tops, F.col("position") == F.col("at")).join(root.select(F.col("tree").alias("all"), F.col("node").alias("root")), "all")
    tops = tops.select(F.col("source").alias("of"), "subroot", "to_root", "root")
    blocks = blocks.join(tops, F.col("tree").eqNullSafe(F.col("of"))).drop("of")
    blocks = blocks.select("tree", F.col("block").alias("at"), "size", "low", "high", F.concat("siblings", "to_root").alias("siblings"), "subroot", "root")
    return _checked(leaves, blocks)


def _checked(leaves: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each leaf with its block's levels and path."""
    documents = F.array_sort(F.collect_list(F.struct("position", "doc_id", "received"))).alias("documents")
    grouped = leaves.groupBy(F.col("tree").alias("of"), F.floor(F.col("position") / BLOCK).alias("block")).agg(documents)
    joined = grouped.join(blocks, F.col("of").eqNullSafe(F.col("tree")) & (F.col("block") == F.col("at")))
    found = joined.select("*", F.posexplode("documents").alias("node", "document"))
    found = found.select(
        "document.*", _piece(F.col("low"), F.col("node"), 1).alias("leaf"), "subroot", "root", F.concat(_path(F.col("node")), "siblings").alias("path")
    )
    proof = F.sha2(F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), ""), 256)
    found = found.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), folded(F.col("received"), F.col("path")).alias("folded_root"))
    return found.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
