"""Deduplication and upsert operators for merging incoming rows into a stored table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.operators.conform import nullify_non_finite
from salescast.schemas import SALES_COLUMNS

# Size of the Bloom filter in ``kept_lines``, in 64-bit words.
_FILTER_WORDS = 2**20


@dataclass(frozen=True)
class MatchSummary:
    """Upsert statistics. ``changed_periods`` lose or gain lines; ``other_periods`` contain only kept lines."""

    changed_periods: list[int]
    other_periods: list[int]
    kept_lines: int
    mostly_kept: bool
    longest_invoice: int


def find_new_rows(
    incoming: DataFrame,
    stored: DataFrame,
    columns: Sequence[str],
    incoming_count: int,
    max_broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Return distinct incoming rows with no stored match on ``columns``. Non-finite numbers are treated as null.

    A single aggregation over the union replaces an anti-join and a distinct, so rows are deduplicated map-side
    before the only shuffle. If ``stored`` is non-empty and ``incoming_count`` is at most ``max_broadcast_rows``,
    the 8-byte hashes of the incoming rows are broadcast to prune nearly all stored rows before that shuffle.
    """
    incoming, stored = (
        nullify_non_finite(df.select(*columns)) for df in (incoming, stored)
    )
    if incoming_count <= max_broadcast_rows and not stored.isEmpty():
        row_hash = F.xxhash64(*columns).alias("row_hash")
        stored = stored.select("*", row_hash).join(
            F.broadcast(incoming.select(row_hash)), "row_hash", "left_semi"
        )

    combined = incoming.withColumn("is_new", F.lit(True)).union(
        stored.select(*columns, F.lit(False))
    )
    return (
        combined.groupBy(*columns)
        .agg(F.bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe semi or anti join on ``join_keys``. ``left`` must not contain non-finite numbers."""
    lookup = nullify_non_finite(right.select(*join_keys)).toDF(
        *(f"other_{name}" for name in join_keys)
    )
    return left.join(
        lookup,
        [F.col(name).eqNullSafe(F.col(f"other_{name}")) for name in join_keys],
        how,
    )


def match_invoices(stored: DataFrame, incoming: DataFrame, period: Column) -> DataFrame:
    """Return one row of upsert metadata per ``invoice_id``.

    ``outcome`` is ``kept`` if the id is only stored, ``inserted`` if it is only incoming and ``replaced`` if both.
    ``stored_code`` is the county code of its last stored line, and ``periods`` lists the periods of its lines on either
    side. ``stored_lines`` counts its stored lines in these periods, and ``incoming_lines`` its incoming lines. Both
    counts include duplicates.

    An upsert joins both sides to this table and never to each other. This avoids join fan-out on a skewed id
    and lets Spark split it across tasks.
    """
    period = period.alias("period")
    combined = stored.select(
        "invoice_id", period, "id", "county_fips_code"
    ).unionByName(
        incoming.select("invoice_id", period, F.lit(True).alias("is_incoming")),
        allowMissingColumns=True,
    )
    outcome = (
        F.when(F.count("is_incoming") == 0, "kept")
        .when(F.count("id") > 0, "replaced")
        .otherwise("inserted")
    )
    return combined.groupBy("invoice_id").agg(
        F.count_if(F.isnotnull("id") & F.isnotnull("period")).alias("stored_lines"),
        F.count("is_incoming").alias("incoming_lines"),
        outcome.alias("outcome"),
        F.max_by("county_fips_code", "id").alias("stored_code"),
        F.collect_set("period").alias("periods"),
    )


def summarize_matches(matches: DataFrame) -> MatchSummary:
    """Summarize the result of ``match_invoices`` in one pass."""
    is_first_period = F.col("period_no") == 0
    # Collects at most two rows per calendar period. Each invoice is counted only in its first listed period.
    totals = (
        matches.select("*", F.posexplode("periods").alias("period_no", "period"))
        .groupBy("period", (F.col("outcome") == "kept").alias("is_kept"))
        .agg(
            F.count_if(is_first_period).alias("invoices"),
            F.sum(F.when(is_first_period, F.col("stored_lines")).otherwise(0)).alias(
                "stored_lines"
            ),
            F.max("incoming_lines").alias("longest_invoice"),
        )
        .collect()
    )
    kept_totals = [row for row in totals if row.is_kept]
    incoming_totals = [row for row in totals if not row.is_kept]
    changed_periods = {row.period for row in incoming_totals}
    return MatchSummary(
        changed_periods=sorted(changed_periods),
        other_periods=sorted({row.period for row in kept_totals} - changed_periods),
        kept_lines=sum(row.stored_lines for row in kept_totals),
        mostly_kept=sum(row.invoices for row in kept_totals)
        > sum(row.invoices for row in incoming_totals),
        longest_invoice=max(
            (row.longest_invoice for row in incoming_totals), default=0
        ),
    )


def kept_lines(
    stored: DataFrame, matches: DataFrame, mostly_kept: bool = False
) -> DataFrame:
    """Return the stored lines whose invoice is not in the incoming batch.

    The join uses the smaller set of invoices: the incoming ones if ``mostly_kept``, otherwise the kept ones. In the
    latter case, a fixed-size, single-hash Bloom filter of the kept ids prunes lines that are definitely replaced
    before the shuffle, and the join then removes the false positives.
    """
    is_kept = F.col("outcome") == "kept"
    invoice_hash = F.xxhash64("invoice_id")
    if mostly_kept:
        return stored.join(matches.filter(~is_kept), "invoice_id", "left_anti").select(
            stored.columns
        )

    word_index = F.pmod(F.shiftright(invoice_hash, 6), F.lit(_FILTER_WORDS)).alias(
        "word"
    )
    bit_mask = F.expr("shiftleft(1L, int(xxhash64(invoice_id) & 63))")
    bloom_filter = (
        matches.filter(is_kept)
        .groupBy(word_index)
        .agg(F.bit_or(bit_mask).alias("bits"))
    )
    candidates = (
        stored.select("*", word_index)
        .join(F.broadcast(bloom_filter), "word")
        .filter(bit_mask.bitwiseAND(F.col("bits")) != 0)
    )
    # The ids are unique, so an inner join adds no duplicates. Spark would run a semi or anti join before the filter.
    kept_ids = matches.filter(is_kept).select(F.col("invoice_id").alias("kept_id"))
    return candidates.join(
        kept_ids, F.col("invoice_id").eqNullSafe(F.col("kept_id"))
    ).select(stored.columns)


def build_upsert_rows(incoming: DataFrame, matches: DataFrame) -> DataFrame:
    """Deduplicate the incoming lines listed in ``matches`` and fill null county codes from the stored invoice.

    A shuffle hash join streams the lines against each partition of ``matches``. Only multi-line invoices can
    contain duplicates, so only their lines are held in memory.
    """

    def join_matches(condition: Column) -> DataFrame:
        stored_codes = matches.filter(condition).select("invoice_id", "stored_code")
        return incoming.join(stored_codes.hint("shuffle_hash"), "invoice_id")

    matched = join_matches(F.col("incoming_lines") == 1).union(
        join_matches(F.col("incoming_lines") > 1).distinct()
    )
    return matched.withColumn(
        "county_fips_code", F.coalesce("county_fips_code", "stored_code")
    ).select(SALES_COLUMNS)
