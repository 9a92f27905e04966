"""Fast, exact token ids with the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Spark runs one task per core; threads of the library's own would only wait for each other.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

LONGEST_PIECE = 100
# Characters that Python counts as white space but the tokenizers' patterns do not.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: A word of Latin letters, perhaps with marks after it, and perhaps another such on the next line: any
#: pre-tokeniser splits it in the same way. An apostrophe is no such mark, since it may begin a suffix.
LETTERS, MARKS = "([A-Za-zÀ-ÖØ-öø-ÿ]+)", "([!-&(-/:-@\\[-`{-~]*)"
PLAIN_WORD = re.compile(f"{LETTERS}{MARKS}(?:\n{LETTERS}{MARKS})?")
PROBES = ("word", "Word", "WÖRTER", "élève", "a")


class ByteLetters(dict):
    """Letters as byte-level vocabularies write them, for ``str.translate``."""

    def __missing__(self, code: int) -> str:
        letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        return self.setdefault(code, "".join(x for x, _ in letters))


class PieceEncoder(dict):
    """Token ids of texts, encoding each distinct word once.

    Byte-level BPE vocabularies split a text into words before they merge, and no split ever spans
    from a visible character to the space after it. So a text may be cut before such a space and
    its pieces encoded on their own, and each distinct piece only once. Texts that hold other
    spacing (runs of spaces, a line end before a space) or very long pieces are encoded whole.

    Plain words go straight to the library's BPE model. Whether that needs a mark for the space before
    them or lower case is found by trial; where neither fits, they take the usual way.

    The encoder is a dictionary from each piece to its ids with a space before it, or to None where it
    can't stand alone; it learns a piece when first asked. After ``remember`` pieces it starts afresh, but
    takes over those of the time before that it meets again. So frequent pieces stay, and memory is bounded.
    """

    def __init__(self, path: str, remember: int = 500_000):
        super().__init__()
        self.before_last: dict[str, bytes | None] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model = self.tokenizer.model
        self.remember = remember
        self.letters = ByteLetters()
        self.marks = lru_cache(10_000)(lambda marks: self._whole([marks])[0])
        self.plain = False
        for self.before, self.fold in ((self.letters[32], str), ("", str.lower)):
            if [self._word(p) for p in PROBES] == self._whole([" " + p for p in PROBES]):
                self.plain = True
                break

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _word(self, word: str, before: str | None = None) -> bytes:
        """The ids of a plain word after a space, or after what ``before`` stands for."""
        word = self.fold(word)
        if not word.isascii():  # the vocabularies write ASCII letters as they are
            word = word.translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize((self.before if before is None else before) + word)]).tobytes()

    def _plain(self, plain: re.Match, before: str | None = None) -> bytes:
        """The ids of what matches ``PLAIN_WORD``."""
        word, marks, below, last = plain.groups()
        # A word met before with other marks, or without, needs no second look.
        ids = (self._word(word, before) if before is not None or not (marks or below) else self[word]) + self.marks(marks)
        return ids + self.marks("\n") + self._word(below, "") + self.marks(last) if below else ids

    def __missing__(self, piece: str) -> bytes | None:
        if len(piece) > LONGEST_PIECE:
            return None
        if piece in self.before_last:
            ids = self.before_last[piece]
        elif self.plain and piece.isascii() and piece.isalpha():
            ids = self._word(piece)
        elif self.plain and (plain := PLAIN_WORD.fullmatch(piece)):
            ids = self._plain(plain)
        elif not piece or piece[-1].isspace() or SEPARATORS.search(piece):
            ids = None
        else:
            ids = self._whole([" " + piece])[0]
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if len(self) > self.remember:
            self.before_last = dict(self)
            self.clear()
        first, *rest = text.split(" ")
        if first and not first[-1].isspace() and not SEPARATORS.search(first):
            try:
                plain = self.plain and len(first) <= LONGEST_PIECE and PLAIN_WORD.fullmatch(first)
                head = self._plain(plain, "") if plain else self._whole([first])[0]
                return b"".join([head, *map(self.__getitem__, rest)])
            except TypeError:  # a piece that must not be encoded on its own
                pass
        return self._whole([text])[0]


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """The encoder for a tokenizer file, kept by a worker from task to task."""
    return PieceEncoder(path)
