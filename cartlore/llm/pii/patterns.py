"""Regex patterns for PII, and the features used to score candidate spans.

Patterns are either bounded, or possessive and anchored at the start of a run. This lets Java match
them in linear time and without recursion, even on very long words or digit sequences.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches of these patterns are always reported as PII if they pass ``is_valid``.
STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<!\d)\d++(?:\.\d++){3}",
    "card": r"\d(?:[ -]?\d)++",
    "phone": r"\+\d[ ().\d-]+\d",
}
# These patterns favour recall and may overlap. The boosted trees classify their matches.
CANDIDATE_PATTERNS = {
    "email": (
        r"(?<![\w.+-])[\w.+-]{1,64}+(?:@| ?[\[(](?i:at)[\])] ?)[A-Za-z0-9-]{1,63}+"
        r"(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]{1,63}+){0,8}+"
    ),
    "ip": r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])",
    "card": r"(?<!\w)\d{4}([ .-]?)\d{4}\1\d{4}\1\d{3,4}(?!\w)",
    "phone": r"(?<![\w+])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\w)",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
    "id_number": r"(?<!\w)(?:\d{3}[ -]\d\d[ -]\d{4}|[A-Z]{0,2}\d{7,12}[A-Z]?)(?!\w)",
    "birth_date": r"(?<!\w)(?:\d\d?([./-])\d\d?\1\d{4}|\d{4}-\d\d-\d\d)(?!\w)",
    "secret": r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)(?=[\d_+/-]*+[A-Za-z])[\w+/-]{8,}+",
}
PII_KINDS = list(CANDIDATE_PATTERNS)
# Every strict or candidate match contains at least one of these characters.
PREFILTER_PATTERN = r"[\d@:\[(]"

# Format features of the matched value.
FORMAT_PATTERNS = [
    *(rf"^.{{{length}}}" for length in (10, 14, 20, 32)),
    *(rf"^(?:\D*+\d){{{n_digits}}}" for n_digits in (3, 7, 9, 10, 12)),
    r"^\d+$",
    r"^[\da-f]+$",
    r"[a-z]",
    r"[A-Z]",
    r"[(\[]",
    r"\.",
    r"-",
    r" ",
    r"::|(?::[^:]*+){7}",
    r"^\d{3}-\d\d-\d{4}$",
    r"^(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$",
    r"^(?:AKIA|ASIA|gh[pos]_|sk[_-]|xox[bp]-)",
]
# Keywords before a span that indicate its kind. The last two entries indicate non-PII numbers.
CUE_WORDS = [
    "e-?mail|mail|contact|write|courriel|correo",
    "ip|ipv6|host|client|address",
    "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "iban|account|transfer|konto|compte|cuenta",
    "ssn|social security|passport|tax id|ausweis|passeport|dni",
    "born|birth|birthday|dob|geboren|née? le|nacimiento",
    "password|passwd|pwd|token|secret|key|bearer|passwort|mot de passe|contraseña",
    "order|invoice|ticket|tracking|serial|isbn|sku|part|item|total|price|population",
    "version|build|release|released|published|updated|commit|checksum|sha1|sha256|md5|mac",
]
# Context features of the text before and after the span.
LEFT_CONTEXT_PATTERNS = [
    *(
        rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})[^\d\n]{{0,16}}\z"
        for words in CUE_WORDS
    ),
    r"""[=:] ?["']?\z""",
    r"\d[ .,-]?\z",
]
RIGHT_CONTEXT_PATTERNS = [
    r"^[.,-]\d",
    r"^ \d",
    r"^ ?(?:[%$€]|(?:kg|km|EUR|USD|bytes)\b)",
]
CONTEXT_CHARACTERS = 32
N_FEATURES = (
    len(PII_KINDS)
    + len(FORMAT_PATTERNS)
    + len(LEFT_CONTEXT_PATTERNS)
    + len(RIGHT_CONTEXT_PATTERNS)
    + 1
)


def is_valid(kind: Column, value: Column) -> Column:
    """Check whether a ``STRICT_PATTERNS`` match is well formed for its kind."""
    n_digits = F.regexp_count(value, F.lit(r"\d"))
    has_valid_octets = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        F.when(kind == "ip", has_valid_octets)
        .when(kind == "card", n_digits.between(12, 19) & _passes_luhn(value))
        .when(kind == "phone", n_digits.between(9, 15))
        .otherwise(True)
    )


def feature_bits(
    kind: Column, value: Column, left_context: Column, right_context: Column
) -> Column:
    """Pack a span's boolean features into a bitmask."""
    features = [
        *(kind == name for name in PII_KINDS),
        *(value.rlike(pattern) for pattern in FORMAT_PATTERNS),
        *(left_context.rlike(pattern) for pattern in LEFT_CONTEXT_PATTERNS),
        *(right_context.rlike(pattern) for pattern in RIGHT_CONTEXT_PATTERNS),
        (kind == "card") & _passes_luhn(value),
    ]
    zero = F.lit(0).cast("long")
    return F.aggregate(
        F.array(*features), zero, lambda bits, bit: 2 * bits + bit.cast("long")
    )


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(F.regexp_extract_all(value, F.lit(r"\d"), 0)).cast("array<int>")
    products = F.transform(digits, lambda digit, i: digit * (1 + i % 2))
    digit_sums = F.transform(products, lambda n: F.when(n > 9, n - 9).otherwise(n))
    return F.aggregate(digit_sums, F.lit(0), lambda total, n: total + n) % 10 == 0
