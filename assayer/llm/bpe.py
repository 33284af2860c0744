"""Byte-level BPE vocabularies: their file, the split into pieces, and a counting transducer."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import regex

#: How byte-level vocabularies split a text; merges never cross the borders.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The same for texts without characters above U+024F, which is much faster.
LATIN_PIECES = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f]+| ?[0-9\xb2\xb3\xb9\xbc-\xbe]+"
    r"| ?[^\t-\r \x85\xa0A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f0-9\xb2\xb3\xb9\xbc-\xbe]+"
    r"|[\t-\r \x85\xa0]+(?![^\t-\r \x85\xa0])|[\t-\r \x85\xa0]+"
)
BEYOND_LATIN = re.compile("[^\x00-\u024f]")
#: White space outside ASCII, in UTF-8.
WIDE_BLANK = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
#: What ASCII's bytes are, as bits; bytes of other characters have none.
LETTER, DIGIT, MARK, BLANK = 1, 2, 4, 8
KINDS = bytes(BLANK if chr(b) in "\t\n\v\f\r " else LETTER if chr(b).isalpha() else DIGIT if chr(b).isdigit() else MARK for b in range(128)) + bytes(128)
#: For each byte the kinds before which its piece always ends. White space may go on with anything, an apostrophe with letters.
ENDS_BEFORE = bytearray(0 if kind == BLANK else 15 - kind for kind in KINDS[:128]) + bytes([BLANK]) * 128
ENDS_BEFORE[ord("'")] = DIGIT | BLANK
#: Pieces and transitions that are remembered before the tables start anew.
MOST_PIECES = 200_000
MOST_STEPS = 400_000


def pieces(text: str) -> list[str]:
    """The text's pieces in order."""
    return (PIECES if BEYOND_LATIN.search(text) else LATIN_PIECES).findall(text)


def borders(data: bytes, stops: np.ndarray) -> np.ndarray:
    """Whether a piece surely ends at each place from 0 to the end of UTF-8 data that holds texts up to ``stops``.

    Not all borders of pieces are found, but what lies between two of these
    places has the same pieces by itself.
    """
    found = np.ones(len(data) + 1, bool)
    before, after = (np.frombuffer(data.translate(table), np.uint8) for table in (ENDS_BEFORE, KINDS))
    np.not_equal(before[:-1] & after[1:], 0, out=found[1:-1])
    if not data.isascii():
        found[[blank.end() for blank in WIDE_BLANK.finditer(data)]] = False
    found[stops] = True
    return found


class Remembered(dict):
    """Values by key, worked out when first asked for.

    When there are too many keys, those not asked for since the last time go.
    Long keys aren't kept.
    """

    def __init__(self, value: Callable[[str | bytes], object]):
        super().__init__()
        self.value = value
        self.before: dict = {}

    def __missing__(self, key: str | bytes):
        found = self.before.get(key)
        if found is None:
            found = self.value(key)
        if len(key) < 60:
            if len(self) >= MOST_PIECES:
                self.before = dict(self)
                self.clear()
            self[key] = found
        return found


class PieceWise:
    """What ``of_piece`` makes of a text's pieces, joined; most pieces come again and again."""

    def __init__(self, of_piece: Callable[[str], object], join: Callable[[Iterable], object]):
        self.join = join
        self.of_piece = Remembered(of_piece)

    def __call__(self, text: str):
        return self.join(map(self.of_piece.__getitem__, pieces(text)))


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """A byte-level BPE vocabulary read from a ``tokenizer.json`` text."""

    def __init__(self, text: str):
        spec = json.loads(text)
        split = spec["pre_tokenizer"]
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError("a byte-level BPE vocabulary without normaliser or prefix space is needed")
        letters = byte_letters()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merges = [tuple(bytes(letters[c] for c in part) for part in pair) for pair in pairs]
        self.added = [x["content"] for x in spec["added_tokens"]]

    @cached_property
    def _added(self) -> regex.Pattern | None:
        return regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None

    def ordinary(self, text: str) -> tuple[list[str], int]:
        """The stretches of text between added tokens, and how many added tokens there are."""
        if not any(x in text for x in self.added):
            return [text], 0
        parts = self._added.split(text)
        return parts, len(parts) - 1


class CountingTransducer:
    """A vocabulary compiled into a deterministic transducer that counts tokens.

    Its states are the tokens. A transition reads the bytes of the next token,
    adds one to the count, and exists only where the merges would leave the two
    tokens side by side. Of all ways to cut a prefix exactly one is such a path,
    so each place in a piece has one state and one count.
    """

    def __init__(self, merges: Iterable[tuple[bytes, bytes]]):
        self.token = {bytes([i]): i for i in range(256)}
        self.halves = [(i, i) for i in range(256)]
        self.merged: dict[tuple[int, int], int] = {}
        self.longest: dict[bytes, int] = {}  # by a token's last two bytes
        self.follows: dict[tuple[int, int], bool] = {}
        for left, right in merges:
            pair, whole = (self.token[left], self.token[right]), left + right
            self.merged[pair] = self.token[whole] = len(self.halves)
            self.halves.append(pair)
            self.longest[whole[-2:]] = max(self.longest.get(whole[-2:], 0), len(whole))

    def _follows(self, left: int, right: int) -> bool:
        """Whether two tokens side by side remain two: undoes their merges from the latest on."""
        a, b, limit = left, right, len(self.halves)
        while self.merged.get((a, b), limit) >= limit:
            if a < 256 and b < 256:
                return True
            if a > b:
                limit, a = a, self.halves[a][1]
            else:
                limit, b = b + 1, self.halves[b][0]
        return False

    def count(self, piece: bytes) -> int:
        """The number of tokens of a piece."""
        if piece in self.token:
            return 1
        if len(self.follows) > MOST_STEPS:
            self.follows.clear()
        states, counts, follows = [-1], [0], self.follows
        for end in range(1, len(piece) + 1):
            for start in range(max(0, end - self.longest.get(piece[max(0, end - 2) : end], 1)), end):
                token = self.token.get(piece[start:end])
                if token is not None:
                    if not start:
                        break
                    step = states[start], token
                    legal = follows.get(step)
                    if legal is None:
                        legal = follows[step] = self._follows(*step)
                    if legal:
                        break
            states.append(token)
            counts.append(counts[start] + 1)
        return counts[-1]
