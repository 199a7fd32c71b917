"""Synthetic annotated sentences containing PII, plus hard negatives in the same formats.

Use them to bootstrap a model when no annotations exist, or union them with real annotations.
"""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.llm.columns import typed_literal

ANNOTATION_SCHEMA = (
    "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
)
# Each wildcard in a template is replaced by one random character from its alphabet.
WILDCARDS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": string.digits + "abcdef",
    "&": string.digits + string.ascii_uppercase,
    "*": string.digits + string.ascii_letters,
}
DATE_TEMPLATES = "##.##.19##|#/##/19##|19##-##-##|##/##/20##"
LONG_NUMBER_TEMPLATES = (
    "#### #### #### ####|################|####.####.####.####|####-####-####-####"
)
GROUPED_NUMBER_TEMPLATES = (
    "0## #######|0# ## ## ## ##|### ### ###|##########|0###/######|###-####"
)
SERIAL_TEMPLATES = "#########|^########|^^#######|########^|### ## ####"
CODE_TEMPLATES = (
    f"{'%' * 18}|{'%' * 32}|{'%' * 40}|{'*' * 12}|{'*' * 28}|??????##|^?????####"
)
# Each family is (PII kind or None for negatives, left-context templates, value templates).
TEMPLATE_FAMILIES = [
    (
        "email",
        "|write to |contact: ",
        "????? [at] ????? [dot] com|????.???(at)??????.org",
    ),
    ("email", "email |mail: |contact me at ", "??????@??????|????.????##@?????"),
    (
        "ip",
        "|client |from host ",
        "2001:%%%:%%%%::%%%|2a0%:%%%%:%%%:%%%%:%%:%%%%:%%%%:%%%%",
    ),
    ("card", "|card |Visa no. |tarjeta: |## |#.### ", LONG_NUMBER_TEMPLATES),
    ("phone", "|call |tel. |reach us on ", "(###) ###-####|###-###-####|###.###.####"),
    (
        "phone",
        "phone: |call me on |Telefon |mobile number is |fax ",
        GROUPED_NUMBER_TEMPLATES,
    ),
    (
        "iban",
        "|IBAN |transfer to ",
        "DE## #### #### #### #### ##|GB##^^^^##############",
    ),
    ("id_number", "|SSN |on file as ", "###-##-####"),
    ("id_number", "passport |SSN: |tax id |DNI |passport number is ", SERIAL_TEMPLATES),
    ("birth_date", "born |born on |date of birth: |DOB |geboren am ", DATE_TEMPLATES),
    (
        "secret",
        'password=|password: |token = "|api_key=|Bearer |the secret is ',
        CODE_TEMPLATES,
    ),
    ("secret", "|key ", f"AKIA{'&' * 16}|ghp_{'*' * 36}|sk-{'*' * 32}"),
    (None, "|npm install |ssh |meet ", "?????@##|?????@latest|???@?????"),
    (None, "|at |MAC |ratio ", "##:##:##|#:#:#|%%:%%:%%:%%:%%:%%"),
    (None, "|order |tracking number |serial: |## ", LONG_NUMBER_TEMPLATES),
    (None, "|invoice |total |population of |pages |ticket ", GROUPED_NUMBER_TEMPLATES),
    (
        None,
        "|in |between ",
        "19##-20##|19## 20##|#### ####|##.######|### ### ### ###|######",
    ),
    (None, "part |SKU |order no. |ISBN ", "###-###-####|###-##-####|978-#-###-#####-#"),
    (None, "|order |item |id=|serial number is ", SERIAL_TEMPLATES),
    (None, "|on |published |updated: |released on |until ", DATE_TEMPLATES),
    (None, '|commit |checksum: |sha256=|build |id = "|see |file=', CODE_TEMPLATES),
    (
        None,
        "|version |model |see ",
        "v#-##-?????|^^^-####|?????-##-???|???/????/####|^^^^^##^^",
    ),
]
SENTENCE_PREFIXES = [
    "",
    "Thanks. ",
    "As we said, ",
    "Note\n",
    "It is listed under the heading ",
    "Voici ",
]
SENTENCE_SUFFIXES = [
    "",
    ".",
    " and so on.",
    ", as before.",
    '"',
    "\nRegards",
    " 12/27",
    " (see above)",
]


def generate_synthetic_annotations(
    spark: SparkSession, per_family: int = 150, seed: int = 0
) -> DataFrame:
    """Generate ``per_family`` random ``[text, spans]`` rows for each of ``TEMPLATE_FAMILIES``."""
    rng = random.Random(seed)
    sentences = [
        _generate_sentence(rng, *family)
        for family in TEMPLATE_FAMILIES
        for _ in range(per_family)
    ]
    return spark.range(0, 1, 1, 1).select(
        F.inline(typed_literal(sentences, f"array<{ANNOTATION_SCHEMA}>"))
    )


def _generate_sentence(
    rng: random.Random, kind: str | None, contexts: str, templates: str
) -> dict:
    prefix = rng.choice(SENTENCE_PREFIXES) + _generate_value(rng, contexts)
    value = _generate_value(rng, templates)
    if kind == "card":
        value = _with_check_digit(value)
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
        if kind
        else []
    )
    return {"text": prefix + value + rng.choice(SENTENCE_SUFFIXES), "spans": spans}


def _generate_value(rng: random.Random, templates: str) -> str:
    template = rng.choice(templates.split("|"))
    return "".join(rng.choice(WILDCARDS.get(char, char)) for char in template)


def _with_check_digit(number: str) -> str:
    digits = [int(char) for char in reversed(number[:-1]) if char.isdigit()]
    total = sum(digits[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[::2])
    return number[:-1] + str(-total % 10)
