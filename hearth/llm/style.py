"""How lines and texts look: shares of symbols, capitals, digits and repeated words.

The measures do not depend on the language of a text. They feed the line labelling and the quality
score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from hearth.llm.words import Words, mix

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5


def _pair(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Two 0/1 tables over bytes in one, so that one pass counts both."""
    return low.astype(np.uint64) | (high.astype(np.uint64) << np.uint64(32))


_byte = np.arange(256)
_upper = (_byte >= 65) & (_byte < 91)
_letter = _upper | ((_byte >= 97) & (_byte < 123)) | (_byte >= 0xC0)
_space = np.isin(_byte, [9, 10, 11, 12, 13, 32])
_SYMBOL_UPPER = _pair(np.isin(_byte, list(SYMBOLS)), _upper)
_LETTER_CHAR = _pair(_letter, ~_space & ((_byte < 128) | (_byte >= 0xC0)))
_MARK_DIGIT = _pair(np.isin(_byte, list(b"!?=_~^{}[]\\")), (_byte >= 48) & (_byte < 58))


def _count(table: np.ndarray, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.add.reduceat(table[data], starts)
    return (both & np.uint64(0xFFFFFFFF)).astype(np.int64), (both >> np.uint64(32)).astype(np.int64)


@dataclass
class Lines:
    """The lines with a word of a block of texts; ``text`` is the text of each line."""

    text: np.ndarray
    words: np.ndarray
    chars: np.ndarray
    symbols: np.ndarray
    repeated: np.ndarray
    features: np.ndarray


LINE_FEATURES = ("constant", "symbols", "capitals", "marks", "digits", "same word again", "symbols in many words", "mostly capitals", "short", "seen before")


def repeated_lines(block: Words, head: np.ndarray) -> np.ndarray:
    """Whether each line, from newline to newline, equals an earlier line of its text."""
    newline = np.flatnonzero(block.data == 10)
    text = block.text_of()[head]
    at = np.searchsorted(newline, block.start[head])
    bound = np.concatenate([[-1], newline, [len(block.data)]])
    low = np.maximum(bound[at] + 1, block.begin[text]).tolist()
    high = np.minimum(bound[at + 1], block.begin[text + 1]).tolist()
    raw, out, seen, last = block.data.tobytes(), np.zeros(len(head), bool), set(), -1
    for i, (t, a, b) in enumerate(zip(text.tolist(), low, high)):
        if t != last:
            seen, last = set(), t
        line = raw[a:b]
        if line in seen:
            out[i] = True
        else:
            seen.add(line)
    return out


def lines_of(block: Words) -> Lines:
    """Measure every line that has a word. ``block`` must have at least one word."""
    text = block.text_of()
    row = np.cumsum(block.data == 10, dtype=np.int64)[block.start] + text
    opens = np.r_[True, row[1:] != row[:-1]]
    head = np.flatnonzero(opens)
    starts = block.start[head]
    words = np.diff(np.r_[head, len(row)])
    symbols, upper = _count(_SYMBOL_UPPER, block.data, starts)
    letters, chars = _count(_LETTER_CHAR, block.data, starts)
    marks, digits = _count(_MARK_DIGIT, block.data, starts)
    again = np.r_[False, (block.code[1:] == block.code[:-1]) & ~opens[1:]]
    same = np.add.reduceat(again.astype(np.int64), head)
    repeated = repeated_lines(block, head)
    per_word = np.minimum(symbols / words, 2)
    capitals = upper / np.maximum(letters, 1)
    features = np.stack([
        np.ones(len(head)), symbols / chars, capitals, marks / chars, digits / chars, same / words,
        (per_word > 0.4).astype(float), ((capitals > 0.6) & (letters > 3)).astype(float), (words < 4).astype(float), repeated.astype(float),
    ], axis=1)
    return Lines(text[head], words, chars, symbols, repeated, features)


def repeated_words(block: Words) -> np.ndarray:
    """For each text, how many of its words lie in five-word windows that it has twice or more."""
    at, code = block.windows(REPEAT_WINDOW)
    text = block.text_of()
    if not len(at):
        return np.zeros(len(block), np.int64)
    code = code ^ mix(text[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(code)
    ranked = code[order]
    same = ranked[1:] == ranked[:-1]
    twice = at[order[np.r_[same, False] | np.r_[False, same]]]
    edge = np.zeros(len(block.code) + 1, np.int64)
    np.add.at(edge, twice, 1)
    np.add.at(edge, twice + REPEAT_WINDOW, -1)
    return np.bincount(text[np.cumsum(edge[:-1]) > 0], minlength=len(block))


TEXT_FEATURES = ("constant", "symbols", "capitals", "marks", "digits", "same word again", "lines with symbols", "capital lines", "short lines", "repeated lines", "words in repeated windows", "length")


def text_features(block: Words) -> np.ndarray:
    """One row of measures per text; all zero but the constant for a text without words."""
    n = len(block)
    out = np.zeros((n, len(TEXT_FEATURES)))
    out[:, 0] = 1
    if len(block.code):
        lines = lines_of(block)
        words = np.diff(block.first)
        for j in range(1, len(LINE_FEATURES)):
            out[:, j] = np.bincount(lines.text, lines.features[:, j] * lines.words, n) / np.maximum(words, 1)
        out[:, 10] = repeated_words(block) / np.maximum(words, 1)
        out[:, 11] = np.log1p(words) / 10
    return out
