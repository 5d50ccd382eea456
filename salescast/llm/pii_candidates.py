"""SQL expressions that extract candidate PII spans and their features from text.

Every pattern runs in linear time without stack growth on any input: quantifiers are possessive or bounded, and a
match can only start at the beginning of a run of matching characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescast.llm.columns import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
CONTEXT_CHARS = 32

# Formats treated as PII regardless of context, provided they pass ``_is_valid``.
HIGH_CONFIDENCE_PATTERNS = (
    (
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", r"[0-9](?:[ -]?[0-9])++"),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
)
# High-recall patterns that also match dates, amounts, order numbers and checksums. Matches may overlap.
CANDIDATE_PATTERNS = (
    (
        "email",
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++ ?(?:@|[\[({]at[\])}]) ?[\p{L}0-9-]++"
        r"(?:(?:\.| ?[\[({]dot[\])}] ?)[\p{L}0-9-]++)++",
    ),
    ("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])"),
    (
        "card",
        r"(?<!\w)(?:[0-9]{13,19}+|[0-9]{4}([ .-])[0-9]{4,6}+\1[0-9]{4,5}+(?:\1[0-9]{4})?)(?!\w)",
    ),
    (
        "phone",
        r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)",
    ),
    ("phone", r"(?<![\w+])[+(]?[0-9][0-9 ()./-]{5,18}[0-9](?!\w)"),
    ("national_id", r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"),
    ("iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"),
    (
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9]|[A-Z]{20})(?=[0-9_-]*+[A-Za-z])[\w-]{16,}+",
    ),
    ("secret", r"""(?<==|= |=["']|= ["'])[\w!#$%^*+/-]{6,}+"""),
    ("secret", r"(?<=: | is )(?=[A-Za-z]++[0-9])[\w!#$%^*+/-]{6,}+"),
)
# Most prose does not match this prefilter, so the patterns above can usually be skipped.
_PREFILTER_PATTERN = r"[0-9@=]|[\[({]at[\])}]|[A-Z]{20}"

# Keywords preceding a span that indicate its PII kind, and negative keywords that indicate non-PII.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to"),
    "ip": ("ip", "address", "host", "client", "server"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social security", "tax id", "national id"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": ("password", "passwd", "pwd", "secret", "token", "key", "bearer"),
}
NEGATIVE_CONTEXT_KEYWORDS = (
    *(
        "order",
        "invoice",
        "isbn",
        "version",
        "serial",
        "tracking",
        "ticket",
        "ref",
        "item",
        "page",
    ),
    *(
        "total",
        "price",
        "date",
        "commit",
        "checksum",
        "sha",
        "build",
        "name",
        "color",
        "size",
    ),
)
_KEY_PREFIX = r"^(?:AKIA|ASIA|AIza|gh[pousr]_|[sp]k[-_]|xox[abp]-)"
_DATE_PATTERN = r"^(?:(?:19|20)[0-9]{2}[-/.][01]?[0-9][-/.][0-3]?[0-9]|[0-3]?[0-9][-/.][0-3]?[0-9][-/.](?:19|20)[0-9]{2})\b"


def high_confidence_spans(text: Column) -> Column:
    """Return ``kind, start, end`` for each high-confidence pattern's leftmost matches that pass validation."""
    valid_matches = F.filter(_all_matches(text, HIGH_CONFIDENCE_PATTERNS), _is_valid)
    return F.transform(valid_matches, lambda match: _span(match))


def candidate_spans(text: Column) -> Column:
    """Return ``kind, start, end, features`` for every match of the candidate patterns."""
    return F.transform(
        _all_matches(text, CANDIDATE_PATTERNS),
        lambda match: _span(match, _features(match)),
    )


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum of a digit string. The sum of a valid number is a multiple of ten."""

    def compute_addend(digit: Column, position: Column) -> Column:
        value = F.ascii(digit) - ord("0")
        return (
            F.when(position % 2 == 0, value)
            .when(value < 5, 2 * value)
            .otherwise(2 * value - 9)
        )

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), compute_addend),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _span(match: Column, *extra_fields: Column) -> Column:
    return F.struct(
        *(match[name].alias(name) for name in ("kind", "start", "end")), *extra_fields
    )


def _all_matches(text: Column, patterns: tuple[tuple[str, str], ...]) -> Column:
    matches = F.concat(*(_matches(text, kind, pattern) for kind, pattern in patterns))
    return F.when(text.rlike(_PREFILTER_PATTERN), matches).otherwise(F.array())


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Return each match with its context and code point offsets, derived from the match and gap lengths."""

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, lambda acc, x: acc + x),
            lambda end, i: F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: build_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty)


def _is_valid(match: Column) -> Column:
    kind, value = match["kind"], match["value"]
    digits = extract_digits(value)
    octets_valid = F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )
    return (
        F.when(kind == "ip", octets_valid)
        .when(
            kind == "card",
            F.length(digits).between(16, 19) & (luhn_sum(digits) % 10 == 0),
        )
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _features(match: Column) -> Column:
    kind, value, before, after = (
        match[name] for name in ("kind", "value", "before", "after")
    )
    digits = extract_digits(value)

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def is_preceded_by(keywords: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})")

    format_features = [
        *(kind == name for name in KINDS),
        F.length(value),
        F.length(digits),
        count_matches(r"\p{L}"),
        count_matches("[A-Z]"),
        count_matches("[0-9]+"),
        count_matches(":"),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(digits).between(13, 19) & (luhn_sum(digits) % 10 == 0),
        value.rlike("^[+(0]"),
        value.rlike(_DATE_PATTERN),
        value.rlike(_KEY_PREFIX),
    ]
    context_features = [
        F.coalesce(
            *(
                F.when(kind == name, is_preceded_by(keywords))
                for name, keywords in CONTEXT_KEYWORDS.items()
            )
        ),
        is_preceded_by(NEGATIVE_CONTEXT_KEYWORDS),
        before.rlike(r"(?:[#$€£/.-]|[0-9] ?)\z"),
        after.rlike(r"^(?:[%/@-]|[ .,:]?[0-9])"),
    ]
    return F.array(
        *(feature.cast("double") for feature in format_features + context_features)
    ).alias("features")
