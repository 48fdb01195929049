"""Merkle manifests: one digest for a whole corpus, and a proof for each document that it belongs to it.

Documents are the leaves of a tree for each language, and the roots of these trees are the leaves of one
more. Every eight nodes in a row have a parent, the digest of theirs. Leaves are kept in aligned blocks, a
block for each row. A level of a block is one string of hexadecimal digests, so parents, siblings and
paths are cut out of it by their places. The top node of each block is a leaf of the next round, until a
tree has a single one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milpa.llm.numbering import numbered
from milpa.sources.sinks import stored

FAN = 8
DIGEST = 64
# Levels of a tree in a block, which has FAN ** LEVELS leaves at most.
LEVELS = 3
SEGMENTS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the concatenated parts, in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def field(column: Column) -> Column:
    """A value as it enters a leaf: its length in bytes, a colon and its text; ``-`` for a null."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def _runs(level: Column) -> Column:
    """The nodes of a level in runs of FAN, which share a parent."""
    width = FAN * DIGEST
    starts = F.sequence(F.lit(0), F.ceil(F.length(level) / width).cast("int") - 1)
    return F.transform(starts, lambda i: F.substring(level, i * width + 1, F.lit(width)))


def _blocks(nodes: DataFrame) -> DataFrame:
    """``nodes(tree, place, total, node, more)`` in blocks: each level's runs, and the ``top`` node.

    A tree with a single node has no further level, so that its leaf is its root.
    """
    size = FAN ** LEVELS
    blocks = (nodes.groupBy("tree", "total", F.floor(F.col("place") / size).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("place", "node", "more"))).alias("nodes"))
              .withColumn("level", F.array_join("nodes.node", "")))
    for height in range(LEVELS):
        grows = F.col("total") > FAN ** height
        blocks = (blocks.withColumn(f"runs{height}", F.when(grows, _runs(F.col("level"))))
                  .withColumn("level", F.when(grows, F.array_join(F.transform(f"runs{height}", lambda r: F.sha2(r, 256)), ""))
                              .otherwise(F.col("level"))))
    return blocks.withColumnRenamed("level", "top")


def _segments(place: Column) -> Column:
    """What stands before and after a node in its run, then its parent in the next, up to the top of the block."""
    def segment(height: int) -> Column:
        above, within = F.floor(place / FAN ** (height + 1)), F.floor(place / FAN ** height) % FAN
        run = F.get(f"runs{height}", above.cast("int"))
        return F.when(run.isNotNull(), F.struct(
            F.substring(run, F.lit(1), (within * DIGEST).cast("int")).alias("before"),
            F.substring(run, ((within + 1) * DIGEST + 1).cast("int"), F.lit(FAN * DIGEST)).alias("after")))

    return F.array_compact(F.array(*[segment(height) for height in range(LEVELS)]))


def merkle_paths(nodes: DataFrame, joined: bool = False) -> DataFrame:
    """The way from each of ``nodes(tree, place, total, node, more)`` to the ``root`` of its tree.

    ``node`` holds the digests of a tree by their ``place`` from 0, and ``more`` is handed through. ``path`` lists
    the siblings of the node and of all above it, split where these stand between them. With ``joined``, the roots
    of the trees, by their numbers from 0, are the leaves of one more tree: ``subroot`` is then the root of the
    node's own tree, and ``root`` and ``path`` go up to that of all.
    """
    size = FAN ** LEVELS
    blocks = stored(_blocks(nodes), "manifest")
    tops = blocks.select("tree", "block", "total", F.col("top").alias("node"), F.lit(None).cast("string").alias("more"))
    if not tops.where(F.col("total") > size).isEmpty():
        above = merkle_paths(tops.select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / size).alias("total"),
                                         "node", "more"), joined)
        above = above.select("tree", F.col("place").alias("block"), "subroot", "root", F.col("path").alias("rest"))
    elif joined:
        trees = tops.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(tops.count()).alias("total"), "node", "more")
        above = merkle_paths(trees).select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("block"),
                                           F.col("node").alias("subroot"), "root", F.col("path").alias("rest"))
    else:
        above = tops.select("tree", "block", F.col("node").alias("subroot"), F.col("node").alias("root"),
                            F.array().cast(SEGMENTS).alias("rest"))
    within = F.col("leaf.place") % size
    return (blocks.join(above, ["tree", "block"]).withColumn("leaf", F.explode("nodes"))
            .select("tree", "leaf.*", "subroot", "root", F.concat(_segments(within), "rest").alias("path")))


def proof_digest(path: Column) -> Column:
    """The digest of all siblings on ``path``, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings on ``path``; the true root only for the true leaf."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["before"], node, s["after"]))


def leaf_digest(text: Column) -> Column:
    """The leaf of a document: the digest of all its fields, with ``text`` for its text."""
    return digest(*[field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")], field(text))


def document_manifest(documents: DataFrame, received: Column | None = None) -> DataFrame:
    """``doc_id``, ``leaf``, ``path``, ``subroot`` and ``root`` of every row of ``documents``, in a tree per language.

    The leaf covers ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; other columns are ignored. Leaves
    stand in the order of their ids, nulls first, those of one id in the order of their digests, so
    repeated rows are leaves of their own. The trees stand in the order of the languages, null first. ``received``
    is the text as it arrived somewhere else; ``received_leaf`` is then the leaf that it gives. An empty
    table gives an empty result.
    """
    text = F.col("text")
    languages = numbered(documents.select("lang").distinct(), ["lang"]).select(
        F.col("lang").alias("_lang"), F.col("place").alias("tree"))
    leaves = (documents.select("doc_id", "lang", leaf_digest(text).alias("leaf"),
                               leaf_digest(text if received is None else received).alias("received_leaf"))
              .join(languages, F.col("lang").eqNullSafe(F.col("_lang"))).drop("lang", "_lang"))
    placed = numbered(leaves, ["doc_id", "leaf"], "tree")
    more = F.struct("doc_id", "received_leaf")
    found = merkle_paths(placed.select("tree", "place", "total", F.col("leaf").alias("node"), more.alias("more")), joined=True)
    return found.select("more.*", F.col("node").alias("leaf"), "path", "subroot", "root")


def verified_documents(documents: DataFrame, received: Column) -> DataFrame:
    """Proofs for ``documents``, and whether the texts ``received`` pass them.

    ``folded_root`` is the root that the received text leads to; ``verified`` says that it is the true one.
    """
    return (document_manifest(documents, received)
            .select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                    folded(F.col("received_leaf"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
