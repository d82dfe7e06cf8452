"""Encoding whole texts with a tokenizer file, word by word from a memo.

A text is cut where a tokenizer never joins characters, so the ids of a text are the ids
of its pieces in a row, and each distinct piece goes through the tokenizer once. Byte-level
tokenizers keep a space with the word behind it: their cuts lie before every single space
that a word follows. For tokenizers of bare words, white space only separates and case doesn't
matter: their pieces are what lies between white space, in lower case.
"""

from __future__ import annotations

import re

from natalis.llm.common import worker_cache

# Entries of the newer half of a worker's memo, about 200 bytes each. Fewer take more time: with 80,000
# encoding takes about 40 % longer than with 600,000.
MEMO_ENTRIES = 350_000
# Pieces of plain Latin letters, digits and marks, for which the rules that split a
# text into words are known here; all others go through the tokenizer whole.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
MARKS = r"""!-&(-/:;=?@\[-`{-~"""
PLAIN = re.compile(f" ?[{LETTERS}0-9{MARKS}]+")
SPACED_WORDS = re.compile(f" ?[{LETTERS}]+| ?[0-9]+| ?[{MARKS}]+")
BARE_WORDS = re.compile(f"[{LETTERS}]+|[0-9]|[{MARKS}]+")
SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to Python, symbols to the tokenizers


def _byte_letters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def _folds_alike(text: str) -> bool:
    """Whether Python's lower case of a text is the tokenizers' for certain.

    It is within Latin-1. Special tokens such as ``<|endoftext|>`` are told apart by their case.
    """
    if "<|" in text:
        return False
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class _Memo(dict):
    """Ids of pieces, each worked out when it is first asked for.

    When the memo is full, what wasn't asked for since it was last full is forgotten.
    """

    def __init__(self, work_out, entries: int):
        self.work_out = work_out
        self.entries = entries
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        ids = self[key] = self.older.get(key) or self.work_out(key)
        return ids

    def trim(self) -> None:
        if len(self) > self.entries:
            self.older = dict(self)
            self.clear()


class PieceEncoder:
    """Ids of texts as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str, memo_entries: int = MEMO_ENTRIES):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.as_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size() + 1)]
        self.spaced = self.whole(" a") != self.whole("a")
        self.line_end = self.whole("\n")
        self.memo = _Memo(self._spaced_piece if self.spaced else self._bare_piece, memo_entries)

    def whole(self, text: str) -> bytes:
        """The ids of a text from one call of the tokenizer."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join([self.as_bytes[i] for i in ids])

    def _word(self, word: str) -> bytes:
        """One word, which the tokenizer doesn't split before merging."""
        if word.isascii():
            word = word.replace(" ", self.letters[32])
        else:
            word = word.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.as_bytes[t.id] for t in self.tokenize(word)])

    def _spaced_piece(self, piece: str) -> bytes:
        if piece.isascii() and piece.startswith(" "):
            if piece[1:].isalpha():
                return self._word(piece)
            if piece[1:-1].isalpha() and piece[-1] in ",.":
                return self.memo[piece[:-1]] + self.memo[piece[-1]]
        if not PLAIN.fullmatch(piece):
            lines = piece.split("\n")
            if len(lines) > 1 and all(map(PLAIN.fullmatch, lines)):  # a single line end stands alone
                return self.line_end.join([self.memo[line] for line in lines])
            return self.whole(piece)
        words = SPACED_WORDS.findall(piece)
        return self._word(piece) if len(words) == 1 else b"".join([self.memo[w] for w in words])

    def _bare_piece(self, piece: str) -> bytes:
        if piece.isascii():
            if piece.isalpha():
                return self._word(piece.lower())
            if piece[:-1].isalpha() and piece[-1] in ",.":
                return self.memo[piece[:-1]] + self.memo[piece[-1]]
        if not PLAIN.fullmatch(piece):
            return self.whole(piece)
        words = BARE_WORDS.findall(piece.lower())
        return self._word(words[0]) if len(words) == 1 else b"".join([self.memo[w] for w in words])

    def _pieces(self, text: str) -> list[str] | None:
        """The pieces of a text, or none if it can't be cut safely."""
        if self.spaced:
            if "\0" in text or re.search(r" \s|\s $", text):  # white space in a row belongs together
                return None
            return text.replace(" ", "\0 ").split("\0")
        if any(c in text for c in SEPARATORS):
            return None
        return (text.lower() if _folds_alike(text) else text).split()

    def encode(self, text: str) -> bytes:
        """The ids of the whole text."""
        pieces = self._pieces(text)
        if pieces is None:
            return self.whole(text)
        self.memo.trim()
        return b"".join(map(self.memo.__getitem__, pieces))


def encoder(path: str, memo_entries: int = MEMO_ENTRIES) -> PieceEncoder:
    """This worker's encoder for a tokenizer file."""
    cache, key = worker_cache("encoders"), (path, memo_entries)
    if key not in cache:
        cache[key] = PieceEncoder(path, memo_entries)
    return cache[key]
