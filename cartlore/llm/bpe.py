"""Byte-level BPE encoding and decoding, with token ids matching the ``tokenizers`` library.

Text is encoded within each partition, without a shuffle. Merges are selected with the segment
tree in ``kernels/merges.py``, so an n-byte word takes O(n log n) time, even for very long words.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from cartlore.llm.columns import make_chunked_udf, sanitize_text
from cartlore.llm.kernels.merges import MergeRules
from cartlore.llm.kernels.tokens import Encoder, Vocabulary, spell_out

DEFAULT_FILE = "byte_bpe_50k.json"
# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 onward.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class BytePairTokenizer:
    """Column functions that convert between text and arrays of token ids."""

    vocabulary: Vocabulary

    @classmethod
    def from_file(cls, path: str | None = None) -> BytePairTokenizer:
        """Load a ``tokenizers`` JSON file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

        The vocabulary is serialized with the tasks, so executors do not need the file.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(file.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{file} is not a plain byte-level BPE vocabulary")
        return cls(_build_vocabulary(config))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Empty or null text produces an empty array.

        No special tokens are added, but any that appear literally in the text get their own id.
        """
        return make_chunked_udf(Encoder(self.vocabulary), "array<int>")(
            sanitize_text(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, keeping special tokens. A null array produces an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        return make_chunked_udf(
            partial(spell_out, self.vocabulary.spellings), "string"
        )(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` text, using one Python UDF."""
        encoder = Encoder(self.vocabulary)
        token_bytes = self.vocabulary.spellings

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays(
                [ids, spell_out(token_bytes, ids)], ["ids", "decoded"]
            )

        return make_chunked_udf(encode_and_decode, "ids array<int>, decoded string")(
            sanitize_text(text)
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


def _build_vocabulary(config: dict) -> Vocabulary:
    token_to_id = config["model"]["vocab"]
    unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    byte_decoder = {byte: byte for byte in PRINTABLE_BYTES} | dict(
        enumerate(unprintable, 0x100)
    )
    special_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in token_to_id.items()
    }
    id_to_bytes |= {token_id: token for token, token_id in special_ids.items()}
    token_bytes = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]
    merges = config["model"]["merges"]
    pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
    rules = [
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in pairs
    ]
    return Vocabulary(
        spellings=pa.array(token_bytes, pa.large_binary()),
        byte_ids=np.array(
            [
                token_to_id[chr(code_point)]
                for code_point in sorted(byte_decoder, key=byte_decoder.get)
            ],
            np.int32,
        ),
        merges=MergeRules(np.array(rules, np.int64).reshape(-1, 3)),
        special_ids=special_ids,
    )
