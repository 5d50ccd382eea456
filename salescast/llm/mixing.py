"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit in its token budget. To fill the remaining budget, each
document gets a sampling key (an exponential variate divided by its quality weight) and is selected in key order.

Prefix sums are computed in two levels so that no task sorts an entire source. Keys are bucketed into bands of about
sqrt(n) rows for a source of n rows. Band totals identify where the budget is exhausted, and only that band is sorted.
The result is one cutoff key per source, which is then applied to the documents in their existing partitions.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm.columns import MARKUP_SYMBOL, null_to_empty, word_count, words
from salescast.llm.staging import stage

MIN_QUALITY, MAX_QUALITY = 1e-3, 1e3


def text_quality(text: Column | str = "text") -> Column:
    """Score text from 0 to 1 by lexical diversity (Herdan's C, largely length-independent), penalised for markup."""
    num_words = word_count(text)
    diversity = F.try_divide(
        F.log1p(F.size(F.array_distinct(words(text)))), F.log1p(num_words)
    )
    num_symbols = F.regexp_count(null_to_empty(text), F.lit(MARKUP_SYMBOL))
    return diversity * F.try_divide(num_words, num_words + num_symbols)


@dataclass(frozen=True, eq=False)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` has columns ``source, weight``; null is a valid source. Sources without a positive, finite weight are
    not sampled. The total budget, ``budget_share`` times the corpus size, is split by weight. Each source is capped at
    ``max_epochs`` times its own size, and the excess is redistributed. ``size`` and ``quality`` are column expressions
    on the documents. A null or negative size is treated as 0, and a null or NaN quality as ``MIN_QUALITY``.
    """

    weights: DataFrame
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 42
    size: Column = field(default_factory=lambda: word_count("text"))
    quality: Column = field(default_factory=text_quality)

    def key(self) -> Column:
        """Return the sampling key that orders documents within a source. It depends only on the row and the seed."""
        uniform = (
            F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(self.seed)), 12) + 0.5
        ) / float(2**52)
        quality = F.greatest(
            F.nanvl(self.quality.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY)
        )
        return -F.log(uniform) / F.least(quality, F.lit(MAX_QUALITY))


def allocate(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per input row: ``doc_id, size, source_size, target, taken, source, epochs, copies, key``.

    Documents are never split, so a source deviates from its ``target`` by at most half the size of its cutoff document.
    Rows with equal keys, such as duplicates, are included or excluded together. Null and empty texts have size 0.
    Empty input returns no rows.
    """
    keyed_df = _stage_sampling_keys(docs, config)
    allocated_df = _join_on_source(
        keyed_df, _build_sampling_plan(keyed_df, config)
    ).withColumn("copies", _copy_count())
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return allocated_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        taken,
        "source",
        "epochs",
        "copies",
        "key",
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, repeating each row of ``docs`` by its ``allocate`` copy count with all columns intact."""
    plan_df = _build_sampling_plan(_stage_sampling_keys(docs, config), config)
    keyed_df = docs.select(
        F.struct("*").alias("row"), "source", config.key().alias("key")
    )
    repeats = F.explode(F.array_repeat(F.lit(0), _copy_count().cast("int")))
    return _join_on_source(keyed_df, plan_df).select("row", repeats).select("row.*")


def _stage_sampling_keys(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = F.greatest(config.size.cast("long"), F.lit(0))
    return stage(
        docs.select("doc_id", "source", size.alias("size"), config.key().alias("key"))
    )


def _build_sampling_plan(keyed_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's budget and the ``cutoff`` key that ends its final, partial epoch."""
    budgets_df = _compute_source_budgets(keyed_df, config)
    # The density of log(key) is at most 1/e for any weights, so no band is oversized.
    band = F.floor(F.log("key") * F.sqrt("rows"))
    banded_df = _join_on_source(keyed_df, budgets_df).withColumn("band", band)
    cutoff_bands_df = stage(
        _find_budget_cutoff(banded_df, "band").select(
            "source", F.col("band").alias("last_band"), "budget"
        )
    )

    band_rows_df = _join_on_source(banded_df.drop("budget"), cutoff_bands_df).filter(
        F.col("band") == F.col("last_band")
    )
    cutoffs_df = _find_budget_cutoff(band_rows_df, "key").select(
        "source",
        F.col("key").alias("cutoff"),
        (2 * F.col("budget") >= F.col("size")).alias("takes_cutoff"),
    )
    return stage(_join_on_source(budgets_df, cutoffs_df))


def _compute_source_budgets(keyed_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` and split it into full ``epochs`` and a remaining ``budget``."""
    weight = F.col("weight").cast("double")
    valid_weights_df = config.weights.filter((weight > 0) & (weight < float("inf")))
    sizes_df = keyed_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    weighted_df = _join_on_source(
        sizes_df, valid_weights_df.groupBy("source").agg(F.max(weight).alias("weight"))
    )
    sources_df = stage(weighted_df.fillna({"weight": 0.0}))

    token_cap = F.col("source_size") * float(config.max_epochs)
    target = F.least(
        weight * _tokens_per_weight(sources_df, token_cap, config.budget_share),
        token_cap,
    )
    epochs = F.coalesce(F.floor(F.try_divide(target, F.col("source_size"))), F.lit(0))
    return sources_df.withColumns(
        {
            "target": target,
            "epochs": epochs,
            "budget": target - epochs * F.col("source_size"),
        }
    )


def _tokens_per_weight(
    sources_df: DataFrame, token_cap: Column, budget_share: float
) -> float:
    """Compute tokens per unit weight by water-filling, redistributing the excess from sources at ``token_cap``."""
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * level >= token_cap
        num_capped, remaining_budget, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum("source_size") * budget_share
            - F.sum(F.when(is_capped, token_cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return level
        level = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Per source, find the ``order_col`` value where cumulative size reaches the budget, and the budget left for it."""
    totals_df = df.groupBy("source", "budget", order_col).agg(
        F.sum("size").alias("size")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - F.col("size")
    remaining_df = totals_df.withColumn("budget", F.col("budget") - preceding_size)
    return remaining_df.filter(
        (F.col("budget") > 0) & (F.col("budget") <= F.col("size"))
    )


def _copy_count() -> Column:
    key, cutoff = F.col("key"), F.col("cutoff")
    return F.col("epochs") + F.when(
        (key < cutoff) | ((key == cutoff) & F.col("takes_cutoff")), 1
    ).otherwise(0)


def _join_on_source(df: DataFrame, per_source_df: DataFrame) -> DataFrame:
    lookup_df = per_source_df.withColumnRenamed("source", "of_source")
    return df.join(
        lookup_df, F.col("source").eqNullSafe(F.col("of_source")), "left"
    ).drop("of_source")
