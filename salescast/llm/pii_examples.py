"""Synthetic training examples for the span classifier, for corpora without PII annotations.

Each example inserts one random value, either PII or a hard negative, between prose snippets from the corpus.
"""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.columns import let
from salescast.llm.pii_candidates import (
    CONTEXT_CHARS,
    NEGATIVE_CONTEXT_KEYWORDS,
    CONTEXT_KEYWORDS,
    extract_digits,
    luhn_sum,
)

# Template placeholders: each is replaced by a random character from its alphabet, and "!" by a Luhn check digit.
_ALPHABETS = {
    "#": digits,
    "&": digits[2:],
    "~": ascii_lowercase,
    "^": ascii_uppercase + digits,
    "%": digits + "abcdef",
    "*": ascii_letters + digits,
}
# Formats that are PII regardless of context.
UNAMBIGUOUS_FORMATS = {
    "email": (
        "~~~~~ [at] ~~~~~~ [dot] com",
        "~~~.~~~~(at)~~~~~.org",
        "~~~~~~ @ ~~~~.net",
        "~~é~~@~~~ü~~.de",
    ),
    "ip": (
        "2001:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2001:db8::%%%:%%%%",
        "fe80::%%%%:%%%:%%%%:%%%%",
    ),
    "card": (
        "37############!",
        "34## ###### ####!",
        "4##############!",
        "5###-####-####-###!",
        "4###.####.####.###!",
    ),
    "phone": (
        "(&##) &##-####",
        "&##-&##-####",
        "&##.&##.####",
        "+1 (&##) &##-####",
        "0& ## ## ## ##",
        "0&# ########",
    ),
    "national_id": ("&##-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB##WEST##############",
        "FR## #### #### #### #### #### ###",
    ),
    "secret": (
        "AKIA" + "^" * 16,
        "ghp_#" + "*" * 35,
        "sk-#" + "*" * 31,
        "xoxb-##########-" + "*" * 20,
    ),
}
# Formats that are PII only when preceded by a context keyword.
AMBIGUOUS_FORMATS = {
    "phone": ("&#########", "&##-####", "&## ### ###"),
    "national_id": ("&########",),
    "secret": (
        "a#" + "%" * 16,
        "#c" + "%" * 30,
        "e#" + "%" * 38,
        "~#" + "*" * 22,
        "~~~~~~##",
    ),
}
NON_PII_FORMATS = (
    *(
        "20##-0&-1#",
        "1#.0&.19##",
        "0&/1#/20##",
        "19##-20##",
        "20##-0&-2# 1#:3#",
        "1#:4#:2#",
        "&.##.####",
        "&.########",
    ),
    *(
        "978-#-###-#####-#",
        "978##########",
        "& ### ###",
        "&####.##",
        "1############",
        "& @ &.##",
    ),
    *(
        "9#############",
        "%%%%%%%%-%%%%-4%%%-a%%%-%%%%%%%%%%%%",
        "~~~~~-~~~~~~~-~~~~-20##",
        "XY##^^^^####",
    ),
)
_SEPARATORS = (" ", ": ", " is ", "=", ' = "', " number ")
_PROSE_PATTERN = rf"(?<!\S)\p{{L}}[\p{{L}} ,.]{{8,{CONTEXT_CHARS}}}(?= )"


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = 6_000, max_snippets: int = 200
) -> DataFrame:
    """Generate ``num_examples`` rows of ``text`` with ground-truth ``spans``.

    The surrounding text comes from the first ``max_snippets`` documents that contain prose.
    """
    prose_df = docs.select(
        F.regexp_extract("text", _PROSE_PATTERN, 0).alias("prose")
    ).filter(F.col("prose") != "")
    snippets = [row.prose for row in prose_df.take(max_snippets)] or [""]

    cases = [
        (kind, template, CONTEXT_KEYWORDS[kind])
        for kind, template in _rows(UNAMBIGUOUS_FORMATS) + _rows(AMBIGUOUS_FORMATS)
    ]
    cases += [(kind, template, ()) for kind, template in _rows(UNAMBIGUOUS_FORMATS)]
    hard_negatives = [
        *NON_PII_FORMATS,
        *(template for _, template in _rows(AMBIGUOUS_FORMATS)),
    ]
    cases += [
        ("", template, keywords)
        for template in hard_negatives
        for keywords in ((), NEGATIVE_CONTEXT_KEYWORDS)
    ]
    case_idx = (F.col("id") % len(cases)).cast("int")
    kinds, templates, keywords = zip(
        *((kind, template, "|".join(keywords)) for kind, template, keywords in cases),
        strict=True,
    )

    values_df = docs.sparkSession.range(num_examples, numPartitions=4).select(
        "id",
        _string_array(kinds)[case_idx].alias("kind"),
        _fill_template(_string_array(templates)[case_idx]).alias("value"),
        _choose_by_hash(F.split(_string_array(keywords)[case_idx], r"\|"), "cue").alias(
            "cue"
        ),
    )
    prefix = F.when(
        F.col("cue") != "",
        F.concat("cue", _choose_by_hash(_string_array(_SEPARATORS), "joiner")),
    ).otherwise("")
    prefixed_df = values_df.withColumn(
        "before",
        F.concat_ws(" ", _choose_by_hash(_string_array(snippets), "before"), prefix),
    )
    start = F.length("before")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    suffix = _choose_by_hash(_string_array([" ", ". ", ", ", '" ']), "ending")
    return prefixed_df.select(
        F.concat(
            "before", "value", suffix, _choose_by_hash(_string_array(snippets), "after")
        ).alias("text"),
        F.when(F.col("kind") != "", F.array(span)).otherwise(F.array()).alias("spans"),
    )


def _rows(formats: dict[str, tuple[str, ...]]) -> list[tuple[str, str]]:
    return [
        (kind, template)
        for kind, templates in formats.items()
        for template in templates
    ]


def _string_array(values) -> Column:
    return F.split(F.lit("\n".join(values)), "\n")


def _choose_by_hash(choices: Column, salt: Column | str) -> Column:
    return F.get(choices, F.pmod(F.hash("id", F.lit(salt)), F.size(choices)))


def _fill_template(template: Column) -> Column:
    alphabets = F.create_map(
        *(F.lit(part) for entry in _ALPHABETS.items() for part in entry)
    )

    def fill_placeholder(char: Column, position: Column) -> Column:
        return F.coalesce(
            _choose_by_hash(F.split(F.try_element_at(alphabets, char), ""), position),
            char,
        )

    def with_check_digit(value: Column) -> Column:
        check_digit = F.pmod(
            -luhn_sum(extract_digits(F.translate(value, "!", "0"))), F.lit(10)
        )
        return F.replace(value, F.lit("!"), check_digit.cast("string"))

    return let(
        F.array_join(F.transform(F.split(template, ""), fill_placeholder), ""),
        with_check_digit,
    )
