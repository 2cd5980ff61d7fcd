"""Exact tokenization of whole texts, and a cache of the lengths of their units.

Byte-level BPE never merges across the single space in front of a word, so a
text is the concatenation of its units: what stands before its first space,
then each further stretch together with the space before it.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np

from marketlake.llm.common import worker_value

CACHED_UNITS = 1 << 17

# The split pattern of byte-level BPE, as its published vocabularies use it.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranked(spec: dict) -> bool:
    """Whether the file is plain byte-level BPE whose ids follow its merges, so
    that ids alone tell which pair merges first."""
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not spec.get("normalizer")
    if not plain or model.get("type") != "BPE" or model.get("ignore_merges") or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")):
        return False
    if any(token[k] for token in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized")):
        return False
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"])
    made = [model["vocab"]["".join(pair)] for pair in pairs]
    return all(a < b for a, b in zip(made, made[1:]))


class Tokenizer:
    """Ids of whole texts under a ``tokenizers`` file or a ``sentencepiece`` model.

    Truncation, padding and added begin or end tokens are off. Special
    strings within a text are handled as the library does by default. Plain
    byte-level BPE runs on ``tiktoken``, which gives the same ids in a fifth
    of the time.
    """

    def encode_array(self, text: str) -> np.ndarray:
        return np.array(self.encode(text), np.uint32)

    def __init__(self, path: str):
        self.special: list[str] | None = None  # None: texts can't be cut at spaces
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode: Callable[[str], list[int]] = lambda text: model.encode(text, num_threads=1)
            return
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if not _ranked(spec):
            from tokenizers import Tokenizer as Model

            model = Model.from_file(path)
            model.no_truncation()
            model.no_padding()
            self.encode = lambda text: model.encode(text, add_special_tokens=False).ids
            return
        import tiktoken

        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        bpe = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = list(special)
        self.encode = lambda text: bpe.encode(text, allowed_special="all") if any(s in text for s in self.special) else bpe.encode_ordinary(text)
        self.encode_array = lambda text: bpe.encode_to_numpy(text, allowed_special="all")


class UnitLengths(dict):
    """Token counts of units, found on first sight and kept.

    Keys are units without the space in front. ``None`` marks a unit that is
    empty or begins with white space: that may join white space before it,
    so such a text is encoded whole. A full cache goes back to ``frequent``.
    """

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int | None]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def __missing__(self, unit: str) -> int | None:
        if len(self) >= len(self.frequent) + CACHED_UNITS:
            self.clear()
            self.update(self.frequent)
        found = self[unit] = self.measure(unit)
        return found

    def measure(self, unit: str) -> int | None:
        return None if not unit or unit[0].isspace() else len(self.tokenizer.encode(" " + unit))

    def total(self, text: str) -> int:
        """Tokens of the whole text."""
        special = self.tokenizer.special
        if special is not None and not any(s in text for s in special):
            first, *rest = text.split(" ")
            found = list(map(self.__getitem__, rest))
            if None not in found:
                return len(self.tokenizer.encode(first)) + sum(found)
        return len(self.tokenizer.encode(text))


def worker_tokenizer(path: str) -> Tokenizer:
    """A tokenizer that a Python worker keeps for its later tasks."""
    return worker_value(("tokenizer", path), lambda: Tokenizer(path))
