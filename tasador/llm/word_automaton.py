"""Word n-grams found by an Aho-Corasick automaton whose payloads compose.

The automaton holds words between two delimiters.  What it emits for a word is
not the word but its CRC-32 and length, and these are enough to work out the
CRC-32 of any run of neighbouring words without joining their texts.
"""

from __future__ import annotations

import re
import zlib
from itertools import chain

import ahocorasick
import numpy as np

_ALL = 0xFFFFFFFF
#: A-Z in lower case; every other ASCII character that is neither letter nor digit delimits words.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
RUN = re.compile("[^ ]+")


def _shifts() -> np.ndarray:
    """Tables that move a CRC-32 past 2**k zero bytes, for each k: by byte of the checksum and its value."""
    one = np.array([[zlib.crc32(b"\0", (value << 8 * byte) ^ _ALL) ^ _ALL for value in range(256)] for byte in range(4)], np.uint32)
    tables = [one]
    for _ in range(31):
        tables.append(_moved(tables[-1], tables[-1]))
    return np.array(tables)


def _moved(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


SHIFTS = _shifts()
SPACE = np.uint32(zlib.crc32(b" "))


def joined(left: np.ndarray, right: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of texts made of a left part, a space and a right part of ``size`` bytes."""
    crc = _moved(left, SHIFTS[0]) ^ SPACE
    for k in range(int(size.max(initial=0)).bit_length()):
        longer = size >> k & 1 == 1
        crc[longer] = _moved(crc[longer], SHIFTS[k])
    return crc ^ right


class WordScanner:
    """Finds the words of texts; the words it met before are in its automaton.

    The automaton is built anew whenever as many new words as it holds have come
    up, until it has ``limit`` words.  Words outside it are found in the gaps
    between its matches, so they are never missed.
    """

    def __init__(self, limit: int = 1 << 15):
        self.limit, self.words, self.held, self.automaton = limit, {}, 0, None

    def _payload(self, word: str) -> int:
        """CRC-32, length in bytes and length in characters, in one number."""
        known = self.words.get(word)
        if known is None:
            data = word.encode()
            known = zlib.crc32(data) | min(len(word), 255) << 32 | len(data) << 40
            if len(word) < 255 and len(self.words) < self.limit:
                self.words[word] = known
        return known

    def _learn(self) -> None:
        if len(self.words) > 2 * self.held or len(self.words) == self.limit > self.held:
            self.automaton, self.held = ahocorasick.Automaton(), len(self.words)
            for word, payload in self.words.items():
                self.automaton.add_word(f" {word} ", payload)
            self.automaton.make_automaton()

    def scan(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """CRC-32 and bytes of every word in order, and the number of the text that it is in."""
        line = " ".join(["", *texts, ""]).encode().translate(PLAIN).decode()
        starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
        known = np.fromiter(chain.from_iterable(self.automaton.iter(line)) if self.automaton else (), np.int64).reshape(-1, 2)
        end, payload = known[:, 0], known[:, 1]
        start = end - (payload >> 32 & 255)
        # A gap of one or two delimiters holds no word.
        before, after = np.r_[0, end], np.r_[start - 1, len(line) - 1]
        gaps = np.flatnonzero(after - before > 1)
        new = [(m.start(), self._payload(m[0])) for a, b in zip(before[gaps].tolist(), after[gaps].tolist()) for m in RUN.finditer(line, a, b)]
        if new:
            at, other = np.array(new, np.int64).T
            start, payload = np.r_[start, at], np.r_[payload, other]
            order = np.argsort(start, kind="stable")
            start, payload = start[order], payload[order]
            self._learn()
        return (payload & _ALL).astype(np.uint32), payload >> 40, np.searchsorted(starts, start, "right") - 1


def run_checksums(crc: np.ndarray, size: np.ndarray, text: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to ``longest`` words, joined by spaces, and the text it is in.  Runs stay within a text."""
    runs, owners, run = [crc], [text], crc
    for n in range(1, longest):
        run = joined(run[:-1], crc[n:], size[n:])
        whole = text[n:] == text[:len(text) - n]
        runs.append(run[whole])
        owners.append(text[n:][whole])
    return np.concatenate(runs), np.concatenate(owners)
