"""Secrets in texts, judged by how many owners share them.

Candidates are found by pattern in whole texts. A credential that several unrelated owners hold
is an example copied from documentation; one that stays with an owner or two looks live. So the
hash of each candidate value is counted over the whole corpus by distinct owners and documents,
and every span carries that verdict back to its document. Values leave the text only as hashes.

All of it is DataFrame functions. Positions come from the pieces between the matches: splitting
and extracting by the same pattern yields alternating lengths that add up to the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.tables import read

# Kinds in the order in which spans that start together are listed: name, pattern, group that
# holds the value, fewest characters of the value.
BASE_KINDS = (
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Unlabelled keys: whole runs of 20 or more characters that mix digits, small and capital letters.
MIXED = (
    "mixed",
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{20})(?=[A-Za-z+/_=-]*[0-9])(?=[A-Z0-9+/_=-]*[a-z])(?=[a-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]+",
    0,
    20,
)

# A value held by at least so many owners is a widely copied example.
COPIED_OWNERS = 3

SPANS = "array<struct<start int, rank int, end int, kind string, value_hash string>>"


def _matches(text: Column, rank: int, name: str, pattern: str, group: int, least: int) -> Column:
    """The matches of one kind from left to right, as SPANS with offsets in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    # The piece after the last match is paired with null.
    pieces = F.zip_with(gaps, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.length(piece["match"])
        value = F.regexp_extract(piece["match"], pattern, group) if group else piece["match"]
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(name).alias("kind"),
            F.sha2(value.cast("binary"), 256).alias("value_hash"),
        )
        spans = F.when(F.length(value) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(SPANS)
    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans.cast(SPANS)).otherwise(none)


def find_secrets(df: DataFrame, owner: str = "source", text: str = "text", copied_owners: int = COPIED_OWNERS) -> DataFrame:
    """``df`` without ``text``, with ``secrets``: an array of start, end, kind, value_hash,
    owners and documents (how many hold the value) and ``live`` (held by fewer than
    ``copied_owners``), sorted by start; null where there are none. Unlabelled keys count
    only where no other kind has found a secret.

    Every row is kept; null and empty texts hold no secrets. A null owner is no owner: a value seen only there has 0 owners and looks
    live. The candidates are checkpointed, so the patterns run once over the texts."""
    base = F.concat(*[_matches(F.col(text), i, *kind) for i, kind in enumerate(BASE_KINDS)])
    rows = (
        df.withColumn("_base", base)
        .withColumn("_mixed", _matches(F.col(text), len(BASE_KINDS), *MIXED))
        .withColumn("_row", F.monotonically_increasing_id())
    )
    clear = F.filter("_mixed", lambda m: ~F.exists("_base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    rows = rows.withColumn("_spans", F.array_sort(F.concat("_base", clear))).drop(text, "_base", "_mixed", "secrets").checkpoint()

    each = rows.select("_row", F.col(owner).alias("_owner"), F.explode("_spans").alias("_span"))
    # Distinct owners and rows are counted in two steps, so a value copied into a large share of
    # all documents is first reduced to a row for each owner.
    by_owner = each.groupBy(F.col("_span.value_hash").alias("value_hash"), "_owner").agg(F.count_distinct("_row").alias("n"))
    spread = by_owner.groupBy("value_hash").agg(F.count("_owner").alias("owners"), F.sum("n").alias("documents"))
    judged = each.join(spread, each["_span.value_hash"] == spread["value_hash"]).groupBy("_row").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "_span.start", "_span.rank", "_span.end", "_span.kind", "_span.value_hash", "owners", "documents",
                    (F.col("owners") < copied_owners).alias("live"),
                )
            )
        ).alias("secrets")
    )
    return rows.join(judged, "_row", "left").drop("_row", "_spans")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, with the number that look live and that are copied examples."""
    found = find_secrets(read(spark, root, "documents").select("doc_id", "source", "text"))

    def count(of) -> Column:
        return F.coalesce(F.size(F.filter("secrets", of)), F.lit(0)).cast("long")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds):
        return lambda s: s["kind"].isin(*kinds)

    base = [name for name, *_ in BASE_KINDS]
    return found.select(
        "doc_id",
        *[count(of_kinds(k)).alias(f"n_{k}") for k in base],
        F.sha2(F.coalesce(joined(F.filter("secrets", of_kinds(*base))), F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce(joined(F.col("secrets")), F.lit("")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: ~s["live"]).alias("n_copied"),
    )
