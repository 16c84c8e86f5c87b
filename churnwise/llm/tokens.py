"""Byte-pair tokenizers for tasks that have no vocabulary file at hand."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken
from pyspark.sql import SparkSession

#: How the vocabularies cut a text before pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(spark: SparkSession, name: str, folder: str | None = None) -> bytes:
    """A vocabulary file ``<name>.tiktoken`` from any storage, read once by the driver.

    ``folder`` is by default the one that TOKENIZER_DIR names.  A vocabulary has
    some 50,000 lines and never grows with the texts.
    """
    path = f"{folder or os.environ['TOKENIZER_DIR']}/{name}.tiktoken"
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


#: Runs of white space that are too long for the pattern, whose matcher keeps a step of each character in mind.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def encode(coder: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """The token ids of a text; a null one has none.

    The pattern makes one piece of a run of white space, but for its last
    character if more text follows.  Long runs are cut out by that rule.
    """
    text, parts, at = text or "", [], 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [coder.encode_to_numpy(text[at:run.start()], disallowed_special=()),
                  np.array(coder._encode_single_piece(text[run.start():end]), np.uint32)]
        at = end
    parts.append(coder.encode_to_numpy(text[at:], disallowed_special=()))
    return np.concatenate(parts) if len(parts) > 1 else parts[0]
