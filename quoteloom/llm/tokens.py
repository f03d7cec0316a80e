"""Byte-level BPE token ids from a public vocabulary file."""

import base64
import os
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# How the 50k byte-level vocabularies split a text before merging its bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Merging takes quadratic time in the length of a word, so a text is encoded in bounded stretches. They end
# before a space, where tokens end anyway, unless there is none for thousands of characters.
_CHUNK_PATTERN = re.compile(r".{1,4096}+\Z|.{1,4095}\S(?= )|.{1,4096}", re.DOTALL)


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary that travels with its tasks, so that executors need not have the file."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Read lines of a base64 token and its rank; by default, the 50k file in ``TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give a path, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
            )
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = map(bytes.split, file.read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @cached_property
    def id_type(self) -> np.dtype:
        """Little-endian and unsigned: two bytes where the vocabulary allows it, else four."""
        return np.dtype("<u2" if max(self.ranks.values()) < 2**16 else "<u4")

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text. Special tokens in it are ordinary text."""
        parts = _CHUNK_PATTERN.findall(text) or [""]
        ids = [
            self._encoding.encode_to_numpy(part, disallowed_special=())
            for part in parts
        ]
        return np.concatenate(ids).astype(self.id_type)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bpe", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={}
        )
