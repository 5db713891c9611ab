"""Sharding along a Hilbert curve over row metadata.

Each metadata dimension is quantised by its own quantiles, a row's cell becomes its index on a
Hilbert curve, and the rows in curve order are cut into runs of equal length. Neighbours on the
curve are close in every dimension, so each shard spans a narrow range of all of them and a
reader that filters on any dimension skips most files.

Everything is DataFrame functions: the curve index is a fold over the bits of a cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitchside.llm.tables import read
from pitchside.operators.ids import row_ids
from pitchside.operators.rank import SMALL_VALUES, prefix_counts, small_prefix_counts

BITS = 5
SHARDS = 24


def text_cuts(df: DataFrame, name: str, cells: int) -> list[str]:
    """Values of a text column that divide its rows, in order of the whole texts, into ``cells`` parts as
    even as its frequent values allow: ``cells`` values at most."""
    counts = df.where(F.col(name).isNotNull()).groupBy(name).agg(F.count("*").alias("_n")).checkpoint()
    few = counts.limit(SMALL_VALUES + 1).count() <= SMALL_VALUES
    summed = (small_prefix_counts if few else prefix_counts)(counts, name, "_n")
    reached = F.floor((F.col("_below") + F.col("_n")) * cells / F.col("_all"))
    return [r[1] for r in summed.groupBy(reached.alias("_cell")).agg(F.min(name)).where("_cell > 0").collect()]


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _bit(b: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), b.cast("int"))


def hilbert_index(cell: Column, dims: int, bits: int = BITS) -> Column:
    """Index on the Hilbert curve of ``cell``, an array of ``dims`` integers of ``bits`` bits.

    Skilling's transform: from the highest bit down, each dimension either inverts or exchanges
    the lower bits of the first one; a Gray code then orders the cells."""

    def turn(x: Column, step: Column) -> Column:
        q, i = _bit(bits - 1 - F.floor(step / dims)), (step % dims).cast("int")
        swapped = F.get(x, F.lit(0)).bitwiseXOR(F.get(x, i)).bitwiseAND(q - 1)
        inverts = F.get(x, i).bitwiseAND(q) != 0
        return F.transform(
            x,
            lambda v, j: F.when(inverts, F.when(j == 0, v.bitwiseXOR(q - 1)).otherwise(v))
            .when((i > 0) & ((j == 0) | (j == i)), v.bitwiseXOR(swapped))
            .otherwise(v),
        )

    def gray(x: Column) -> Column:
        return F.transform(x, lambda _, i: F.aggregate(F.slice(x, F.lit(1), i + 1), F.lit(0), lambda a, b: a.bitwiseXOR(b)))

    def untwist(x: Column) -> Column:
        top = F.get(x, F.lit(dims - 1))
        mask = F.aggregate(
            F.sequence(F.lit(1), F.lit(bits - 1)), F.lit(0), lambda t, b: F.when(top.bitwiseAND(_bit(b)) != 0, t.bitwiseXOR(_bit(b) - 1)).otherwise(t)
        ) if bits > 1 else F.lit(0)
        return _with(mask, lambda m: F.transform(x, lambda v: v.bitwiseXOR(m)))

    def interleave(x: Column) -> Column:
        def add(index: Column, step: Column) -> Column:
            bit = F.get(x, (step % dims).cast("int")).bitwiseAND(_bit(bits - 1 - F.floor(step / dims))) != 0
            return index * 2 + bit.cast("long")

        return F.aggregate(F.sequence(F.lit(0), F.lit(bits * dims - 1)), F.lit(0).cast("long"), add)

    steps = F.sequence(F.lit(0), F.lit((bits - 1) * dims - 1)) if bits > 1 else F.array().cast("array<int>")
    turned = F.aggregate(steps, cell, turn)
    return _with(_with(_with(turned, gray), untwist), interleave)


def curve_order(df: DataFrame, dims: list[Column], bits: int = BITS, name: str = "curve") -> DataFrame:
    """Add the curve index of ``dims``, numbers or texts. A null value lies in a dimension's first
    cell. Cells end at quantiles over all rows, approximate ones for numbers."""
    cuts = [i / (1 << bits) for i in range(1, 1 << bits)]
    values = df.withColumns({f"_dim{i}": d for i, d in enumerate(dims)})
    texts = [i for i in range(len(dims)) if isinstance(values.schema[f"_dim{i}"].dataType, StringType)]
    numbers = [i for i in range(len(dims)) if i not in texts]
    values = values.withColumns({f"_dim{i}": F.col(f"_dim{i}").cast("double") for i in numbers})
    bounds = {i: text_cuts(values, f"_dim{i}", 1 << bits) for i in texts}
    if numbers:
        found = values.agg(*[F.percentile_approx(f"_dim{i}", cuts) for i in numbers]).first()
        bounds |= dict(zip(numbers, found))

    def quantised(i: int) -> Column:
        # Distinct cuts below the value: a frequent value does not leave cells unused.
        below = [(F.col(f"_dim{i}") > b).cast("int") for b in sorted(set(bounds[i] or []))]
        return F.coalesce(sum(below, F.lit(0)), F.lit(0))

    cell = F.array(*[quantised(i) for i in range(len(dims))])
    return values.withColumn("_cell", cell).withColumn(name, hilbert_index(F.col("_cell"), len(dims), bits)).drop(
        "_cell", *[f"_dim{i}" for i in range(len(dims))]
    )


def cut_shards(df: DataFrame, dims: list[Column], tie: list[Column], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1, row counts at most one apart) and ``slot`` (position
    in the shard, from 0) along the Hilbert curve of ``dims``.

    Rows in the same cell are ordered by ``tie``; equal rows are interchangeable. With fewer rows
    than shards some shards stay empty. Columns named shard or slot are replaced. Rows are
    numbered over a range shuffle, so a cell that holds most rows is spread over many tasks."""
    ordered = curve_order(df.drop("shard", "slot"), dims, name="_curve").withColumns({f"_tie{i}": t for i, t in enumerate(tie)})
    ties = [f"_tie{i}" for i in range(len(tie))]
    numbered = row_ids(ordered, "_rank", ["_curve", *ties])
    rows = numbered.agg(F.count("*")).first()[0] or 1
    first = F.ceil(F.col("shard") * rows / shards)
    return (
        numbered.withColumn("shard", F.floor((F.col("_rank") - 1) * shards / rows).cast("int"))
        .withColumn("slot", (F.col("_rank") - 1 - first).cast("long"))
        .drop("_curve", "_rank", *ties)
    )


def document_dims(length: Column) -> list[Column]:
    """Language, source and length: what readers of a document corpus filter by."""
    return [F.col("lang"), F.col("source"), length]


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, in 24 shards of equal row counts; a null text has no
    bytes."""
    digests = read(spark, root, "documents").select(
        "doc_id",
        "lang",
        "source",
        F.length("text").alias("length"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return cut_shards(digests, document_dims(F.col("length")), [F.col("doc_id"), F.col("text_crc32")]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
