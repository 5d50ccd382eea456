"""Extract the county and start date from free-text forecast requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.functions.dates import extract_first_date
from salescast.runtime import materialize

_WORD_CHARACTER = r"[\p{L}\p{Nd}]"


def normalize_county_name(county_col: str) -> Column:
    """Uppercase and trim a county name for text matching."""
    return F.trim(F.upper(county_col))


def get_distinct_counties(
    sales: DataFrame, county_col: str = "county_name"
) -> DataFrame:
    """Return the distinct, non-empty normalized county names in ``sales`` as ``name``."""
    raw_names = sales.select(county_col).distinct()
    return (
        raw_names.select(normalize_county_name(county_col).alias("name"))
        .filter(F.col("name") != "")
        .distinct()
    )


def fill_missing_request_fields(requests: DataFrame, counties: DataFrame) -> DataFrame:
    """Fill in a request's missing ``county`` and ``start_date`` from its ``user_intent``, where possible."""
    missing_county = requests.filter(F.isnull("county")).select(
        "request_id", F.upper("user_intent").alias("text")
    )
    filled = requests.join(
        find_first_mentions(missing_county, counties), "request_id", "left"
    ).select(
        "request_id",
        F.coalesce("county", "name").alias("county"),
        F.coalesce("start_date", extract_first_date(F.col("user_intent"))).alias(
            "start_date"
        ),
    )
    return filled.withColumn(
        "is_complete", F.isnotnull("county") & F.isnotnull("start_date")
    )


def canonicalize_county_names(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Replace each request's ``county`` with its most frequent spelling in ``daily``. Unmatched names are unchanged."""
    by_name = daily.groupBy(normalize_county_name("county").alias("name"))
    canonical_names = materialize(
        by_name.agg(F.mode("county", deterministic=True).alias("usual"))
    )
    joined = requests.join(
        canonical_names, normalize_county_name("county") == F.col("name"), "left"
    )
    return joined.withColumn("county", F.coalesce("usual", "county")).select(
        requests.columns
    )


def find_first_mentions(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Return the first ``name`` mentioned in ``text`` for each ``request_id``, breaking ties by longest match.

    A match must have no letter or digit directly before or after it. To avoid a cross join of texts and names,
    the token at each position determines the candidate name lengths, and substrings of those lengths
    are equi-joined to the names.
    """
    names = materialize(names)
    max_length = names.agg(F.max(F.length("name"))).first()[0] or 0
    lengths = names.select(
        _first_token(F.col("name")).alias("word"), F.length("name").alias("length")
    ).distinct()

    # At each position not preceded by a letter or digit, capture enough text for any name plus a boundary character.
    excerpt_pattern = rf"(?s)(?=(.{{1,{max_length + 1}}}))(?:{_WORD_CHARACTER}++.?|.)"
    excerpt = F.col("excerpt")
    length = F.col("length")
    excerpts = texts.select(
        "request_id",
        F.posexplode(F.regexp_extract_all("text", F.lit(excerpt_pattern), 1)).alias(
            "place", "excerpt"
        ),
    )
    return (
        excerpts.withColumn("word", _first_token(excerpt))
        .join(lengths, "word")
        .filter(~F.substring(excerpt, length + 1, 1).rlike(_WORD_CHARACTER))
        .withColumn("name", F.substring(excerpt, 1, length))
        .join(names, "name")
        .groupBy("request_id")
        .agg(F.min_by("name", F.struct("place", -F.length("name"))).alias("name"))
    )


def _first_token(text: Column) -> Column:
    """Extract the leading alphanumeric token of ``text``, falling back to its first character."""
    return F.regexp_extract(text, rf"(?s)\A(?:{_WORD_CHARACTER}+|.)", 0)
