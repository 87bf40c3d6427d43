"""Row numbering that can divide large keys.

``row_number()`` over a window puts every row of a key in one task, and the
adaptive planner cannot split a window partition. ``number_rows`` therefore
numbers in one of two ways, which the caller chooses by a condition on the
keys, from what the keys mean and never from the data's size:

* the plain window (one shuffle), for keys that few rows share;
* for keys that any number of rows may share, in pieces. Rows are
  range-partitioned on (key, order), so that one key's rows spread over many
  consecutive pieces, and numbered within each piece. Only keys that lie in
  several pieces need more: the rows they have in earlier pieces are added. There are
  fewer of these keys than pieces, so they are broadcast at any size of the table.

Both give exactly 1..n per key in the requested order. The second writes its
pieces to the shared folder when the operator is called.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronicle.functions.keys import null_safe_key
from chronicle.storage import stored

_K = "_number_key"
_PIECE = "_piece"


def number_rows(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    out: str,
    split: Column | None = None,
    pieces: int | None = None,
    count_out: str | None = None,
    neighbours: dict[str, tuple[str, int]] | None = None,
    filled: dict[str, str] | None = None,
) -> DataFrame:
    """Add ``out`` = row_number() over (partition by ``keys`` order by ``order``).

    Rows that meet ``split``, a condition on the keys, are numbered in pieces.
    With ``count_out``, also add the number of rows of the key.
    ``neighbours`` maps a new column to (source column, step): the source
    value of the next row of the key (step 1) or the one before (step -1), or NULL.
    ``filled`` maps a new column to a source column: its value in the row itself or, where
    that is NULL, in the nearest later row of the key that has one.
    """
    neighbours, filled = neighbours or {}, filled or {}

    def numbered(rows: DataFrame, within: list[str], number: str, count: str | None) -> DataFrame:
        w = Window.partitionBy(*within).orderBy(*order)
        onwards = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        new = {number: F.row_number().over(w)}
        new |= {name: F.lead(src, 1).over(w) if step > 0 else F.lag(src, 1).over(w) for name, (src, step) in neighbours.items()}
        new |= {name: F.first(src, ignorenulls=True).over(onwards) for name, src in filled.items()}
        if count:
            new[count] = F.count(F.lit(1)).over(Window.partitionBy(*within))
        return rows.withColumns(new)

    if split is None:
        return numbered(df, keys, out, count_out)
    cold = numbered(df.where(~split), keys, out, count_out)

    keyed = df.where(split).withColumn(_K, null_safe_key(*keys))
    n = pieces or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = keyed.repartitionByRange(n, F.col(_K).asc(), *order).withColumn(_PIECE, F.spark_partition_id())
    # Range bounds come from sampling, so the pieces are written once, to the
    # shared folder, and everything else is read from that one copy.
    local = stored(numbered(ranged, [_K, _PIECE], "_local", "_rows"), "numbered")

    # Per piece of a divided key: what its rows in other pieces add.
    first = {f"_first_{name}": F.min_by(src, "_local") for name, (src, step) in neighbours.items() if step > 0}
    last = {f"_last_{name}": F.max_by(src, "_local") for name, (src, step) in neighbours.items() if step < 0}
    fills = {f"_fill_{name}": F.min_by(name, "_local") for name in filled}
    parts = (
        local.join(F.broadcast(_divided_keys(local)), _K, "left_semi")
        .groupBy(_K, _PIECE)
        .agg(F.count(F.lit(1)).alias("_size"), *[c.alias(name) for name, c in (first | last | fills).items()])
    )
    w = Window.partitionBy(_K).orderBy(_PIECE)
    after = w.rowsBetween(1, Window.unboundedFollowing)
    others = parts.select(
        _K,
        _PIECE,
        F.sum("_size").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.sum("_size").over(Window.partitionBy(_K)).alias("_all"),
        *[F.lead(name).over(w).alias(name) for name in first],
        *[F.lag(name).over(w).alias(name) for name in last],
        *[F.first(name, ignorenulls=True).over(after).alias(name) for name in fills],
    )
    joined = local.join(F.broadcast(others), [_K, _PIECE], "left")
    values = {out: (F.col("_local") + F.coalesce("_before", F.lit(0))).cast("int")}
    if count_out:
        values[count_out] = F.coalesce("_all", "_rows")
    for name, (_, step) in neighbours.items():
        at_edge = F.col("_local") == (F.col("_rows") if step > 0 else F.lit(1))
        values[name] = F.when(at_edge, F.col(f"_first_{name}" if step > 0 else f"_last_{name}")).otherwise(F.col(name))
    for name in filled:
        values[name] = F.coalesce(name, f"_fill_{name}")
    return cold.unionByName(joined.withColumns(values).select(*cold.columns))


def _divided_keys(local: DataFrame) -> DataFrame:
    """The keys with rows in several pieces: each ends one piece and begins another."""
    ends = local.groupBy(_PIECE).agg(F.min(_K).alias("_least"), F.max(_K).alias("_most"))
    ending = ends.select(F.col("_most").alias(_K), F.col(_PIECE).alias("_from"))
    beginning = ends.select(F.col("_least").alias(_K), F.col(_PIECE).alias("_to"))
    return ending.join(beginning, _K).where("_from < _to").select(_K).distinct()
