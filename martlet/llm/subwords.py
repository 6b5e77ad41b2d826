"""Sub-word ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
#: How texts are split before merging; merges never cross these parts.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A mark between texts; its id follows those of the vocabulary.
END_OF_TEXT = "<|endoftext|>"
#: Runs of blanks from this length are merged directly, as the pattern's search would fail on them.
LONG_BLANKS = 100_000
_LONG = re.compile(r"[\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]{%d,}" % LONG_BLANKS)


def read_ranks(path: str | None = None) -> bytes:
    """The vocabulary file at ``path``, by default the one in ``$TOKENIZER_DIR``.

    Read where a job is planned and sent to the workers, which need no file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def encode(ranks: bytes, text: str) -> np.ndarray:
    """The ids of ``text``; where it says ``END_OF_TEXT``, that is one id."""
    encoding = _encoding(ranks)
    if len(text) < LONG_BLANKS or not _LONG.search(text):
        return encoding.encode_to_numpy(text, allowed_special="all")
    ids = []
    for number, part in enumerate(text.split(END_OF_TEXT)):
        ids += [encoding.eot_token] if number else []
        at = 0
        for run in _LONG.finditer(part):
            # A run's last blank belongs to what follows.
            end = run.end() - (run.end() < len(part))
            ids += encoding.encode_ordinary(part[at:run.start()])
            ids += encoding._encode_single_piece(part[run.start():end])
            at = end
        ids += encoding.encode_ordinary(part[at:])
    return np.array(ids, np.uint32)
