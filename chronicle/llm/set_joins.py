"""Documents joined by their sets of word runs, treating small and large sets differently."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronicle.llm.components import link_buckets, shared_buckets
from chronicle.llm.near_duplicates import shingle_sets
from chronicle.llm.scratch import written
from chronicle.llm.words import slices
from chronicle.sources.tables import read_table

# Reading a shingle of a set costs little beside writing a row; about as many shingles are read per row written.
READ_PER_ROW = 50


def _first_hashes(words: int, percent: int):
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            out = []
            for own in shingle_sets(frame["text"], words):
                size = len(own)
                apart = size * (100 - percent) // 100
                need = apart // 2 + 1
                # Without room for a difference, a set is linked with equal ones only.
                first = own[: apart + need] if (100 - percent) * (size + 1) >= 100 else own[:0]
                same = np.frombuffer(hashlib.md5(own.tobytes()).digest(), np.int64)
                out.append((size, *same, need, first.view(np.int64)))
            columns = pd.DataFrame(out, columns=["n_shingles", "set1", "set2", "need", "first"])
            yield columns.assign(node=frame["node"].to_numpy())

    return rows


def _whole_sets(words: int):
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            own = [shingles.view(np.int64) for shingles in shingle_sets(frame["text"], words)]
            yield pd.DataFrame({"node": frame["node"].to_numpy(), "own": own})

    return rows


def _with_company(sets: DataFrame) -> DataFrame:
    """The nodes of ``sets(node, need, first)`` that may be similar to another.

    Two similar sets share the ``need`` smallest hashes of their common
    shingles, and both hold them in ``first``. So a set goes on only if ``need``
    entries of its ``first`` occur in another's as well.
    """
    shared = shared_buckets(sets.select(F.explode("first").alias("key"), "node"))
    return (
        shared.groupBy("node").agg(F.count("*").alias("found"))
        .join(sets.select("node", "need"), "node").where("found >= need").select("node")
    )


def candidate_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """``(key, node)``: any two sets of ``sets(node, own)`` that are similar but not equal share a key.

    Shingles are ordered from rare to frequent, alike in all sets. Of its first
    ones, as many as may differ between similar sets plus two, two similar sets share
    at least two, and one less of them holds at least one shared shingle.

    * Small sets enumerate all pairs of these shingles as keys, which hardly ever bring
      sets together that aren't similar.
    * Large sets would have too many pairs. They scan the inverted lists of single
      shingles, as do the small sets that are large enough to be similar to a large one.

    The boundary between both is the size at which the rows written and the
    sets compared cost least in all, from the counts of all sets.
    """
    exploded = sets.select("node", F.size("own").alias("size"), F.explode("own").alias("shingle"))
    counts = exploded.groupBy("shingle").agg(F.count("*").alias("n"))
    ordered = F.sort_array(F.collect_list(F.struct("n", "shingle")))
    apart = F.floor(F.col("size") * (100 - percent) / 100).cast("int")
    first = written(
        exploded.join(counts, "shingle").groupBy("node", "size").agg(ordered.alias("all"))
        .select("node", "size", F.slice("all", 1, apart + 2).alias("lists"))
        # The last entry counts for pairs only. Shingles of one set alone are no keys.
        .select(
            "node", "size",
            F.transform(F.filter("lists", lambda x: x.n > 1), lambda x: x.shingle).alias("pairs"),
            F.transform(F.filter(F.slice("lists", 1, apart + 1), lambda x: x.n > 1), lambda x: x.shingle).alias("lists"),
        )
    )
    boundary = _boundary(first)
    pairs = F.flatten(F.transform(
        "pairs",
        lambda x, at: F.transform(
            F.filter("pairs", lambda _, other: other > at), lambda y: F.xxhash64(x, y)
        ),
    ))
    small = first.where(F.col("size") < boundary).select(F.explode(pairs).alias("key"), "node")
    large = first.where(100 * F.col("size") >= percent * boundary).select(F.explode("lists").alias("key"), "node")
    return small.union(large)


def _boundary(first: DataFrame) -> int:
    """The size from which scanning lists costs less than enumerating pairs."""
    pairs, lists = F.size("pairs"), F.size("lists")
    costs = first.groupBy("size").agg(
        F.sum(pairs * (pairs - 1) / 2).alias("pairs"),
        F.sum(lists * (1 + F.col("size") / READ_PER_ROW)).alias("lists"),
    )
    below = Window.orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    above = Window.orderBy("size").rowsBetween(0, Window.unboundedFollowing)
    total = F.coalesce(F.sum("pairs").over(below), F.lit(0)) + F.sum("lists").over(above)
    # Beyond the largest set, all sets count as small.
    whole = costs.agg(F.max("size") + 1, F.sum("pairs"))
    best = costs.select("size", total.alias("cost")).union(whole).where("size is not null").orderBy("cost", "size").first()
    return best["size"] if best else 0


def join_similar_sets(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row ``(id, n_shingles, component_id)`` per document.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more. ``component_id`` is the
    smallest id reachable over links. No link is missed:

    1. Documents with equal sets are one class, and its smallest id goes on for it.
    2. Sets whose first hashes are hardly found elsewhere have no partner, see
       ``_with_company``. Most documents end here, without their whole sets being shuffled.
    3. The rest is joined by keys of small and large sets, see ``candidate_buckets``.
    4. Members of a bucket are compared on whole sets, without trying all
       pairs, see ``link_buckets``.

    NULL, empty and blank texts have no shingles and no links. A NULL id is kept
    with a NULL component. Rows that share an id count as one document.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text"))
    read = written(texts.mapInPandas(
        _first_hashes(words, percent),
        "node long, n_shingles long, set1 long, set2 long, need int, first array<long>",
    ))
    filled = read.where("n_shingles > 0 and node is not null")
    classes = filled.groupBy("set1", "set2").agg(F.min("node").alias("class"), F.count("*").alias("copies"))
    copies = written(
        filled.join(classes.where("copies > 1"), ["set1", "set2"]).where("node != class").select("node", "class")
    )
    left = _with_company(filled.where(F.size("first") > 0).join(copies, "node", "left_anti"))
    # What is left grows with the documents, so the texts are joined by a shuffle at every size.
    near = texts.join(left.hint("merge"), "node", "left_semi").dropDuplicates(["node"])
    sets = written(near.mapInPandas(_whole_sets(words), "node long, own array<long>"))
    linked = link_buckets(shared_buckets(candidate_buckets(sets, percent)), sets, percent)

    followed = copies.join(linked.select(F.col("node").alias("class"), "component"), "class", "left").select(
        "node", F.coalesce("component", "class").alias("component")
    )
    found = linked.union(followed).groupBy("node").agg(F.min("component").alias("component"))
    return read.join(found, "node", "left").select(
        F.col("node").alias(id_column), "n_shingles", F.coalesce("component", "node").alias("component_id")
    )


def joined_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of four-word runs are 85 % equal."""
    return join_similar_sets(read_table(spark, folder, "documents"), words=4, percent=85)
