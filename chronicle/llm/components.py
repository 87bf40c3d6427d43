"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from chronicle.llm.scratch import passing_tables, written

SLOTS = 2**18
# A set is summed up in so many integers of 64 bits.
WORDS = 8


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes. The large star links each
    node's larger neighbours to its smallest neighbour; the small star does
    so with the smaller neighbours. Each step groups for one minimum per node,
    which combines before the shuffle, and joins it back, so that no node's
    neighbours are ever gathered in one task. Links with a NULL end and links
    from a node to itself are ignored.
    """
    edges = written(_directed(links.select("a", "b")))
    state = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.where("b > a").join(smallest, "a").select("b", F.least("a", "least").alias("least"))
        large = _directed(large)
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").select("b", "least").union(smallest.select("a", "least"))
        edges = written(_directed(small))
        now = _state(edges)
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = now


def _state(edges: DataFrame) -> Row:
    """Their number and the sum of their hashes, which tell whether a step changed them."""
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def _directed(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node ``a`` to the smaller ``b``."""
    a, b = links.columns
    return (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct()
    )


def shared_buckets(members: DataFrame) -> DataFrame:
    """The distinct ``(key, node)`` of ``members`` whose key has several nodes, written as a table."""
    # A window needs the members once, and most keys have one node: they are shuffled a single time.
    bucket = Window.partitionBy("key")
    ends = members.select("key", "node", F.min("node").over(bucket).alias("least"), F.max("node").over(bucket).alias("most"))
    return written(ends.where("least < most").select("key", "node").distinct())


def link_buckets(members: DataFrame, sets: DataFrame, percent: int, source: str = "own",
                 shingles: Callable[[Column], Column] = lambda own: own, by_size: bool = False) -> DataFrame:
    """Components ``(node, component)`` of the similar sets among members of the same bucket.

    ``members`` comes from ``shared_buckets``; ``sets`` holds ``own``, the array
    of distinct shingle hashes, for each of its nodes. Sets with a Jaccard
    similarity of ``percent`` / 100 or more are linked. Where a text is smaller than its
    hashes, ``sets`` may hold the text as column ``source`` instead, from which ``shingles``
    makes the array wherever it is needed. ``by_size`` first splits buckets by the sizes
    of their sets, so that only sets near enough in size meet. Not all pairs are tried:

    1. Each member is compared with its bucket's centre only, and the links found
       are joined into components. The centre is the node with the most company
       in all its buckets: the text that a group of altered copies stems from
       shares more buckets than the copies do.
    2. Links between the other members of one bucket that are still in different
       components are found by their rare shingles, see ``_across``. A bucket of
       two has no such members.

    So every link between members of a bucket lies within a component.
    """
    def similar(pairs: DataFrame) -> DataFrame:
        # Written pairs have a known size, and a few of them are sent to the sets instead of the other way round.
        return _similar(written(_likely(pairs, marks, percent)), sets.select("node", source), shingles)

    with passing_tables(members.sparkSession):
        marks = written(_marks(sets.select("node", shingles(F.col(source)).alias("own"))))
        if by_size:
            members = _like_sized(members, marks, percent)
        sizes = members.groupBy("key").agg(F.count("*").alias("size"))
        # A hash breaks ties, so that buckets with the same members agree on a centre.
        company = 1024 * F.sum("size") + F.pmod(F.xxhash64("node"), F.lit(1024))
        company = members.join(sizes, "key").groupBy("node").agg(company.alias("company"))
        centres = members.join(company, "node").groupBy("key").agg(F.max_by("node", "company").alias("centre"))
        others = written(members.join(centres, "key").where("node != centre"))
        tried = others.select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b"))
        links = written(similar(tried.distinct()))
        undecided = _outside(others, links)
        open_sets = undecided.select("node", "part").distinct().join(sets.select("node", source), "node")
        open_sets = open_sets.select("node", "part", shingles(F.col(source)).alias("own"))
        left = _together(_across(open_sets, percent), undecided)
        found = connected_components(links.union(similar(left)))
        return written(found, keep=True)


def _like_sized(members: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The buckets split by size class; each member is in its own class and the next.

    Similar sets are of the same or of neighbouring classes, so they still share a bucket.
    """
    size_class = F.floor(F.log("size") / F.log(F.lit(101 / percent)))
    return shared_buckets(
        members.join(marks.select("node", "size"), "node")
        .select(F.explode(F.array(size_class, size_class + 1)).alias("class"), "key", "node")
        .select(F.xxhash64("key", "class").alias("key"), "node")
    )


def _marks(sets: DataFrame) -> DataFrame:
    """``(node, size, marks)``: each set's size, and a bit for each place that one of its hashes falls on."""
    bit = F.expr(f"shiftleft(1L, cast(shiftright(shingle, {WORDS.bit_length() - 1}) & 63 as int))")
    words = [F.bit_or(F.when(F.pmod("shingle", F.lit(WORDS)) == n, bit).otherwise(F.lit(0))) for n in range(WORDS)]
    shingles = sets.select("node", F.explode("own").alias("shingle"))
    return shingles.groupBy("node").agg(F.count("*").alias("size"), F.array(*words).alias("marks"))


def _likely(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """``(a, b, least)``: the pairs that can be similar by their marks, and how many shingles they must share.

    A place that only one of two sets marks stands for a shingle that the other lacks. So
    no similar pair is lost, and most others go before whole sets are shuffled for them.
    """
    def shared(own: str, other: str) -> Column:
        """How many shingles of a set the other can have at most."""
        for n in range(WORDS):
            lacking = F.get(f"{own}.marks", F.lit(n)).bitwiseAND(F.bitwise_not(F.get(f"{other}.marks", F.lit(n))))
            left = (left if n else F.col(f"{own}.size")) - F.bit_count(lacking)
        return left

    # The similarity of sets of sizes s and t with c in common is c / (s + t - c).
    least = F.expr(f"({percent} * (x.size + y.size) + {99 + percent}) div {100 + percent}")
    return (
        pairs.join(marks.select(F.col("node").alias("a"), F.struct("size", "marks").alias("x")), "a")
        .join(marks.select(F.col("node").alias("b"), F.struct("size", "marks").alias("y")), "b")
        .select("a", "b", least.alias("least"), F.least(shared("x", "y"), shared("y", "x")).alias("most"))
        .where("most >= least")
        .select("a", "b", "least")
    )


def _similar(pairs: DataFrame, sources: DataFrame, shingles: Callable[[Column], Column]) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets share ``least`` shingles or more."""
    node, source = sources.columns
    return (
        pairs.join(sources.select(F.col(node).alias("a"), F.col(source).alias("own")), "a")
        .join(sources.select(F.col(node).alias("b"), F.col(source).alias("other")), "b")
        .where(F.size(F.array_intersect(shingles(F.col("own")), shingles(F.col("other")))) >= F.col("least"))
        .select("a", "b")
    )


def _together(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that are in one bucket."""
    keys = members.groupBy("node").agg(F.collect_list("key").alias("keys"))
    return (
        pairs.join(keys.select(F.col("node").alias("a"), "keys"), "a")
        .join(keys.select(F.col("node").alias("b"), F.col("keys").alias("others")), "b")
        .where(F.arrays_overlap("keys", "others"))
        .select("a", "b")
    )


def _across(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of ``sets(node, part, own)`` in different parts that can be similar, by the first shingle they share.

    Shingles are ordered from rare to frequent, alike in all sets. Sets of sizes
    s and t have at most the shingles from their first shared one on in common,
    and need ``percent`` (s + t) / (100 + ``percent``) of them. So altered copies
    of one text that differ too much meet only where they share a change.

    Any common order will do, so shingles are counted in ``SLOTS`` slots by their
    hashes. These counts go to every task, and only the first shingles are shuffled.
    """
    counts = _slot_counts(sets).scalar()
    ranked = F.sort_array(F.transform("own", lambda x: F.struct(F.get("counts", _slot(x)).alias("n"), x.alias("shingle"))))
    rare = F.floor(F.col("size") * (100 - percent) / 100).cast("int") + 1
    first = written(
        sets.select("node", "part", F.size("own").alias("size"), "own", counts.alias("counts"))
        .select("node", "part", "size", F.posexplode(F.slice(ranked, 1, rare)).alias("place", "shingle"))
        .where("shingle.n > 1")
        .select("node", "part", "size", "place", F.col("shingle.shingle").alias("shingle"))
    )
    # The smaller set of a pair must share one of still fewer shingles.
    smaller = first.where((100 + percent) * F.col("place") <= (100 - percent) * F.col("size")).alias("x")
    larger = first.alias("y")
    left = F.least(F.expr("x.size - x.place"), F.expr("y.size - y.place"))
    return (
        smaller.join(
            larger,
            F.expr("x.shingle = y.shingle and x.part != y.part and x.size <= y.size")
            & ((100 + percent) * left >= percent * F.expr("x.size + y.size")),
        )
        .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b"))
        .distinct()
    )


def _slot(shingle: Column) -> Column:
    return F.pmod(shingle, F.lit(SLOTS)).cast("int")


def _slot_counts(sets: DataFrame) -> DataFrame:
    """One row with an array: how many shingles of all sets fall into each slot."""
    found = sets.select(F.explode("own").alias("shingle")).groupBy(_slot(F.col("shingle")).alias("id")).agg(F.count("*").alias("n"))
    slots = sets.sparkSession.range(SLOTS).join(found, "id", "left").select(F.struct("id", F.coalesce("n", F.lit(0)).alias("n")).alias("slot"))
    return slots.agg(F.transform(F.sort_array(F.collect_list("slot")), lambda slot: slot.n))


def _outside(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components: ``part``, their own, and ``main``, the largest."""
    placed = members.join(connected_components(links), "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("part")
    )
    parts = placed.groupBy("key", "part").agg(F.count("*").alias("size"))
    mixed = (
        parts.groupBy("key")
        .agg(F.count("*").alias("parts"), F.max(F.struct("size", "part")).alias("main"))
        .where("parts > 1")
        .select("key", F.col("main.part").alias("main"))
    )
    return written(placed.join(mixed, "key"))
