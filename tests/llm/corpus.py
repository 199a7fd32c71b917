"""Small test corpora and helpers. All words, toxic terms and PII are synthetic."""

import os
import random
from functools import cache
from pathlib import Path

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlore.llm.bpe import DEFAULT_FILE, BytePairTokenizer
from tests.support.frames import make_frame

SYLLABLES = {
    "ka": "ka ki ko ta ti to mu na ra shi".split(),
    "ul": "ul ör sch ber ung ei en ta ß pf".split(),
    "zh": "жи ло ва ст ни ко ра ей".split(),
}
# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "row key node digest place component run size shard slot tie point label score spans kind"
    " count held best rules vector copies position class_id n_links"
).split()
LONG_TEXT = "All work and no play. " * 100_000
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t"),
    (None, "a row without an id"),
    (9004, "a repeated row"),
    (9004, "a repeated row"),
    (9005, "one id"),
    (9005, "two texts"),
    (-(2**63), "\x00 \N{SHOPPING TROLLEY} e\N{COMBINING ACUTE ACCENT}"),
    (2**63 - 1, LONG_TEXT),
]


def generate_text(seed, n_words, lang="ka"):
    """Generate seeded random text with sentences of about ten words."""
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})


def doc_frame(spark, rows):
    """Build a multi-partition DataFrame of ``[doc_id, text]`` plus ``CLASHING_COLUMNS``."""
    return with_clashing_columns(
        make_frame(spark, "doc_id long, text string", rows).coalesce(3)
    )


@cache
def own_tokenizer():
    return BytePairTokenizer.from_file()


@cache
def library_tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@cache
def library_ids(text):
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def brute_force_components(ids, has_edge):
    """Compute connected components by brute force.

    Returns ``(id, degree, min_id, id == min_id)`` for each row, where ``min_id`` is the smallest
    non-null id in the row's component.
    """
    nodes = range(len(ids))
    neighbours = [[b for b in nodes if a != b and has_edge(a, b)] for a in nodes]
    results = []
    for node in nodes:
        visited, stack = {node}, [node]
        while stack:
            unvisited = set(neighbours[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        min_id = min((ids[n] for n in visited if ids[n] is not None), default=None)
        results.append((ids[node], len(neighbours[node]), min_id, ids[node] == min_id))
    return results
