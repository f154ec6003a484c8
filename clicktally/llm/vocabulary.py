"""Token ids and token counts of whole texts, equal to what the vocabularies' own tokenizers give, in less time."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np

#: Lengths that a worker remembers besides the frequent ones, and the longest pre-token that is worth it.
CACHED_LENGTHS, CACHED_CHARS = 1 << 18, 64


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The contents of the file ``name`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _Lengths(dict):
    """Token lengths of pre-tokens: a fixed table of frequent ones, and a cache of those met since."""

    def __init__(self, frequent: Iterable[tuple[str, int]], encode: Callable[[str], list[int]]):
        super().__init__(frequent)
        self.encoded = lambda word: len(encode(word))
        self.cached = lru_cache(CACHED_LENGTHS)(self.encoded)

    def __missing__(self, word: str) -> int:
        return self.cached(word) if len(word) <= CACHED_CHARS else self.encoded(word)


class TokenCounter:
    """Counts tokens for a byte-level vocabulary by adding up the lengths of a text's pre-tokens.

    ``frequent`` holds pre-tokens whose lengths are known. ``ranks`` is the
    vocabulary of ``tokenizer_json`` as ranks of byte strings; it encodes the
    others faster.
    """

    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, tokenizer_json: str, ranks: str, frequent: tuple[tuple[str, int], ...] = ()):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_pattern = regex.compile(self.SPLIT).findall
        pairs = (line.split() for line in ranks.splitlines())
        whole = tiktoken.Encoding("pre-tokens", pat_str=r"[\s\S]+", mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
        self.lengths = _Lengths(frequent, whole.encode_ordinary)
        self.compared: set[str] = set()
        self.disputed: set[str] = set()

    def _by_tokenizer(self, text: str) -> list[str]:
        return [text[start:end] for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _agreed(self, text: str) -> bool:
        """Whether the pattern and the tokenizer class all characters alike. They may know different versions of Unicode."""
        characters = set(text)
        for c in characters - self.compared:
            probe = f"a{c}1{c}!"  # splits differently for letters, digits, white space and others
            if self.by_pattern(probe) != self._by_tokenizer(probe):
                self.disputed.add(c)
        self.compared |= characters
        return self.disputed.isdisjoint(characters)

    def split(self, text: str) -> list[str]:
        """The pre-tokens of a text, as the tokenizer splits it."""
        return self.by_pattern(text) if text.isascii() or self._agreed(text) else self._by_tokenizer(text)

    def count(self, text: str) -> int:
        """Tokens of a text, as the tokenizer gives them. Texts with special tokens in them are left to it."""
        if any(token in text for token in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        return sum(map(self.lengths.__getitem__, self.split(text)))


class LowerCaseEncoder:
    """Encodes texts for a lower-case vocabulary that drops white space and marks the ends of words.

    The vocabulary has two tokens for each letter: one within a word and one
    that ends it. Here the ending one is written as the capital, which
    lower-case text leaves free, so that a fast encoder of plain byte strings
    can be used. Punctuation ends a word as itself and has a control character
    within one. Texts with characters that have no such form go to the
    vocabulary's own tokenizer.
    """

    PLAIN = re.compile(r"[\t\n\r -\[\]_a-}À-ÖØ-öø-þ]*")
    #: The printable character that stands for each byte in the file: its own where it has one, else the next from 256 on.
    PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
    BYTES = {256 + i: b for i, b in enumerate(sorted({*range(256)} - PRINTABLE))}
    LETTERS, DIGITS = {*range(97, 123), *range(128, 256)}, {*range(48, 58)}
    PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in "\\^`~"]
    #: Bytes as they end a word, and punctuation as it stands within one. The sharp s takes the place of the multiplication sign.
    ENDS = {**{b: b - 32 for b in (*range(97, 123), *range(160, 191))}, 159: 151, **{b: b for b in (*DIGITS, *PUNCTUATION)}}
    WITHIN = dict(zip(PUNCTUATION, [*range(1, 9), *range(14, 32), 127, 0], strict=False))
    WORD = "[a-zß-öø-þ\x00-\x08\x0e-\x1f\x7f]*[A-ZÀ-Þ0-9!-/:-@\\[-`{-~]"
    SHORT = re.compile(b"(?<![!-/:-@\\[-`{-~])'(?:s|t|re|ve|m|ll|d)")

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        ranks = {bytes([b]): (1 << 20) + b for b in range(256)}
        within = {**{b: b for b in self.LETTERS}, **self.WITHIN}
        for token, rank in json.loads(tokenizer_json)["model"]["vocab"].items():
            word = token.removesuffix("</w>")
            code = [self.BYTES.get(ord(c), ord(c)) for c in word]
            code = [within.get(b) for b in code[:-1]] + [(within if word == token else self.ENDS).get(b) for b in code[-1:]]
            if code and None not in code:
                ranks[bytes(code)] = rank
        self.encode = tiktoken.Encoding("words", pat_str=self.WORD, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        byte = np.arange(256)
        self.letter, self.punctuation = np.isin(byte, [*self.LETTERS]), np.isin(byte, self.PUNCTUATION)
        self.ends, self.within = (np.array([m.get(b, b) for b in byte], np.uint8) for m in (self.ENDS, self.WITHIN))

    def ids(self, text: str) -> np.ndarray:
        """Token ids of a text, as the tokenizer gives them."""
        if "<|" in text or not self.PLAIN.fullmatch(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint16)
        code = text.lower().encode()
        data = np.append(np.frombuffer(code, np.uint8), np.uint8(32))
        letter, punctuation = self.letter[data], self.punctuation[data]
        ends = letter[:-1] & ~letter[1:]
        inner = punctuation[:-1] & punctuation[1:]
        if b"'" in code:
            for short in self.SHORT.finditer(code):
                inner[short.start()], ends[short.end() - 1] = True, True
        data = data[:-1]
        data = np.where(ends, self.ends[data], np.where(inner, self.within[data], data))
        return np.array(self.encode(data.tobytes().decode()), np.uint16)


@lru_cache(maxsize=2)
def shared_table(kind: type, *settings: object) -> TokenCounter | LowerCaseEncoder:
    """One encoder for each worker process, so that it outlives a task."""
    return kind(*settings)
