"""URL filtering with association rules, using only DataFrame operations and Spark's FP-growth.

Hand-written site rules take precedence when they match. For all other URLs, FP-growth mines the token combinations
that predict a verdict on labelled URLs. Rules that meet the support and confidence thresholds go into an inverted
index, and each URL is classified by its highest-confidence matching rule (Liu, Hsu and Ma, 1998).
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.columns import ascii_lower, let, null_to_empty
from salescast.llm.staging import stage

ALLOW, BLOCK = "allow", "block"
# FP-growth enumerates every subset of a frequent transaction, so longer URLs are split into overlapping token windows.
WINDOW_TOKENS = 12
_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_RULES_SCHEMA = "tokens array<string>, verdict string, support double, confidence double, anchor string"


class SiteRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def apply_site_rules(pages: DataFrame, site_rules: Sequence[SiteRule]) -> DataFrame:
    """Apply the longest matching site rule to each page, returning ``page_id, url, host, path, rule, verdict``.

    The host is parsed after the first ``://`` and lower-cased. Null URLs and URLs without ``://`` get an empty host and
    path. Block rules win ties in length. ``rule`` and ``verdict`` are null if no rule matches.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            site_rules,
            key=lambda rule: (len(rule.host + rule.path), rule),
            reverse=True,
        )
    ]
    best_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed = pages.select(
        "page_id",
        "url",
        ascii_lower(_extract_url_part("url", 1)).alias("host"),
        _extract_url_part("url", 2).alias("path"),
    )
    return parsed.withColumn("outcome", best_match).select(*parsed.columns, "outcome.*")


def url_tokens(url: Column | str) -> Column:
    """Return the distinct host, path and query tokens, prefixed by URL component. Numbers are normalized to ``0``."""

    def tokenize_part(part_name: str, group: int) -> Column:
        text = F.regexp_replace(F.lower(_extract_url_part(url, group)), "[0-9]+", "0")
        tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+|0"), 0)
        return F.transform(
            tokens, lambda token: F.concat(F.lit(f"{part_name}:"), token)
        )

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.9,
    min_urls: int = 5,
    max_tokens: int = 3,
) -> DataFrame:
    """Mine ``tokens, verdict, support, confidence, anchor`` rules from all distinct ``url, verdict`` rows.

    A rule has up to ``max_tokens`` tokens, and must hold for a ``min_support`` fraction of the URLs and for at least
    ``min_urls``. It is pruned if a subset of its tokens has equal or higher confidence. ``anchor`` is its least
    frequent token. Rows with a null URL or an unknown verdict are ignored, and no rules are returned without labels.

    A window has 298 combinations of up to three tokens, so the defaults yield at most 29,800 rules at any input size.
    """
    valid_urls = labelled_urls.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & F.col("url").isNotNull()
    )
    windows = (
        valid_urls.select("url", "verdict")
        .distinct()
        .withColumn("window", F.explode(_token_windows(url_tokens("url"))))
    )
    transactions = stage(
        windows.select(F.array_append("window", F.col("verdict")).alias("items"))
    )
    num_transactions = transactions.count()
    if num_transactions < max(min_urls, 1):
        return transactions.limit(0).select(
            F.inline(F.lit(None).cast(f"array<struct<{_RULES_SCHEMA}>>"))
        )

    # Subtract 0.5 because FPGrowth rounds up when converting minSupport back to a count.
    fp_growth = FPGrowth(
        minSupport=max(min_support, (min_urls - 0.5) / num_transactions)
    )
    verdicts = F.array(F.lit(ALLOW), F.lit(BLOCK))
    itemsets = fp_growth.fit(transactions).freqItemsets.select(
        F.sort_array(F.array_except("items", verdicts)).alias("tokens"),
        F.get(F.array_intersect("items", verdicts), 0).alias("verdict"),
        "freq",
    )
    itemsets = stage(itemsets.filter(F.size("tokens").between(1, max_tokens)))
    antecedents = itemsets.filter(F.col("verdict").isNull()).select(
        "tokens", F.col("freq").alias("urls")
    )
    rules = (
        itemsets.filter(F.col("verdict").isNotNull())
        .join(antecedents, "tokens")
        .withColumns(
            {
                "support": F.col("freq") / num_transactions,
                "confidence": F.col("freq") / F.col("urls"),
            }
        )
        .filter(F.col("confidence") >= min_confidence)
        .drop("freq", "urls")
    )
    return stage(_with_anchor(_prune_redundant_rules(rules), antecedents))


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Classify each page, returning ``page_id, host, path, rule, verdict, mined_rule, confidence, url``.

    ``rule`` is the site rule that was applied. If there is none, ``mined_rule`` holds the tokens of the best matching
    mined rule, ranked by confidence, then support, then block over allow. Unmatched, null and malformed URLs are
    allowed. Duplicate rows are removed, and empty input returns no rows.
    """
    site_verdicts = apply_site_rules(pages, site_rules)
    rule_struct = F.struct("confidence", "support", "verdict", "tokens").alias("mined")
    rule_index = mined_rules.select(
        F.col("anchor").alias("token"), rule_struct, F.size("tokens").alias("needed")
    )

    # Safe to collect: rules contain only frequent tokens, of which there are at most WINDOW_TOKENS / min_support.
    vocabulary = [
        row[0] for row in mined_rules.select(F.explode("tokens")).distinct().collect()
    ]
    in_vocab_tokens = F.filter(url_tokens("url"), lambda token: token.isin(vocabulary))
    tokenized = site_verdicts.withColumn(
        "own", F.when(F.col("rule").isNull(), in_vocab_tokens)
    )
    has_all_tokens = F.size(F.array_intersect("own", "mined.tokens")) == F.col("needed")
    page_tokens = tokenized.withColumn("own_token", F.explode_outer("own"))
    rule_matches = page_tokens.join(
        rule_index, (F.col("own_token") == F.col("token")) & has_all_tokens, "left"
    )
    return (
        rule_matches.groupBy(site_verdicts.columns)
        .agg(F.max("mined").alias("mined"))
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            F.coalesce("verdict", "mined.verdict", F.lit(ALLOW)).alias("verdict"),
            F.array_join("mined.tokens", " ").alias("mined_rule"),
            "mined.confidence",
            "url",
        )
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(null_to_empty(url), _URL_PATTERN, group)


def _token_windows(tokens: Column) -> Column:
    stride = WINDOW_TOKENS // 2

    def split_into_windows(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items) - stride, F.lit(1)), F.lit(stride)
        )
        return F.transform(starts, lambda start: F.slice(items, start, WINDOW_TOKENS))

    return let(tokens, split_into_windows)


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Keep rules with higher confidence than every same-verdict rule on a proper subset of their tokens."""
    masks = F.sequence(F.lit(0), F.pow(2.0, F.size("tokens")).cast("int") - 2)
    subsets = F.transform(
        masks,
        lambda mask: F.filter("tokens", lambda _, index: F.getbit(mask, index) == 1),
    )
    subrules = rules.select(
        F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("rival")
    )
    with_subrules = rules.withColumn("part", F.explode(subsets)).join(
        subrules, ["part", "verdict"], "left"
    )
    with_best_subrule = with_subrules.groupBy(rules.columns).agg(
        F.coalesce(F.max("rival"), F.lit(0.0)).alias("rival")
    )
    return with_best_subrule.filter(F.col("confidence") > F.col("rival")).drop("rival")


def _with_anchor(rules: DataFrame, antecedents: DataFrame) -> DataFrame:
    token_counts = antecedents.filter(F.size("tokens") == 1).select(
        F.col("tokens")[0].alias("token"), "urls"
    )
    rule_tokens = rules.withColumn("token", F.explode("tokens")).join(
        token_counts, "token"
    )
    return rule_tokens.groupBy(rules.columns).agg(
        F.min_by("token", F.struct("urls", "token")).alias("anchor")
    )
