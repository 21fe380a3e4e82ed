"""Match a weighted lexicon against text with an Aho-Corasick automaton, normalizing common obfuscations first."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick
import regex

# Latin letters mapped to their Cyrillic and Greek homoglyphs.
_HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "һНΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Zero-width characters that can be inserted into a word to evade matching.
_INVISIBLE_CHARS = "\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}\N{WORD JOINER}"
# Leetspeak digits and symbols mapped to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("01345789@$!", "oieastbgasi")

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
} | dict.fromkeys(_INVISIBLE_CHARS, "")
_OBFUSCATED_CHAR_PATTERN = re.compile(f"[{''.join(_HOMOGLYPH_TO_LATIN)}]")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!][0-9@$]*")
_ASCII_SEPARATOR_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
_UNICODE_SEPARATOR_PATTERN = regex.compile(r"[^\x00-\x7F\p{L}\p{M}\p{N}]+")


def fold(text: str) -> list[str]:
    """Split text into lowercase words, normalizing homoglyphs and leetspeak to Latin letters.

    Accents are preserved because they distinguish words in many languages.
    """
    if not text.isascii():
        text = _OBFUSCATED_CHAR_PATTERN.sub(
            lambda match: _HOMOGLYPH_TO_LATIN[match[0]],
            unicodedata.normalize("NFKC", text),
        )
        text = _UNICODE_SEPARATOR_PATTERN.sub(" ", text)
    return (
        _LEETSPEAK_PATTERN.sub(_decode_leetspeak, text.lower())
        .encode()
        .translate(_ASCII_SEPARATOR_TABLE)
        .decode()
        .split()
    )


def _decode_leetspeak(run: re.Match[str]) -> str:
    """Decode a leetspeak run, skipping numbers, `!` at a word boundary, and three or more symbols after a word."""
    after_letter = run.string[max(run.start() - 1, 0) : run.start()].isalpha()
    before_letter = run.string[run.end() : run.end() + 1].isalpha()
    if run[0][0] == "!":
        is_leetspeak = after_letter and before_letter
    else:
        is_leetspeak = (
            before_letter or after_letter and (run[0][0].isdigit() or len(run[0]) < 3)
        )
    return run[0].translate(_LEETSPEAK_TABLE) if is_leetspeak else run[0]


class Lexicon:
    """Weighted words and phrases, with exception phrases that suppress any matches inside them.

    Entries match whole words. A leading or trailing `*` is a wildcard, so `idiot*` also matches `idiots`.
    """

    def __init__(
        self, weights: Mapping[str, float], exceptions: Iterable[str] = ()
    ) -> None:
        self.weights = dict(weights)
        self.exceptions = tuple(exceptions)
        self._automaton = ahocorasick.Automaton()
        patterns = {
            _build_entry_pattern(entry): weight
            for entry, weight in self.weights.items()
        }
        # "1" is normalized to "i" but can also stand for "l", so match both spellings.
        patterns = {
            pattern.replace("l", "i"): weight for pattern, weight in patterns.items()
        } | patterns
        for pattern, weight in (
            patterns | dict.fromkeys(map(_build_entry_pattern, self.exceptions))
        ).items():
            if pattern.strip():
                self._automaton.add_word(
                    pattern, (len(pattern.lstrip()) - 1, len(pattern.strip()), weight)
                )
        self._automaton.make_automaton()

    def hits(self, words: list[str]) -> dict[int, float]:
        """Map the index of each normalized word that starts a match to the highest weight matched there."""
        if not len(self._automaton):
            return {}
        text = f" {' '.join(words)} "
        raw_matches = self._automaton.iter(text)
        matches = [
            (end - offset, weight is not None, length, weight)
            for end, (offset, length, weight) in raw_matches
        ]
        hits = {}
        exception_end = 0
        char_pos = 1
        word_idx = 0
        for start, is_entry, length, weight in sorted(
            matches, key=lambda match: match[:2]
        ):
            if not is_entry:
                exception_end = max(exception_end, start + length)
            elif start + length > exception_end:
                char_pos, word_idx = start, word_idx + text.count(" ", char_pos, start)
                hits[word_idx] = max(hits.get(word_idx, weight), weight)
        return hits


def _build_entry_pattern(entry: str) -> str:
    prefix, suffix = ("" if char == "*" else " " for char in (entry[:1], entry[-1:]))
    return prefix + " ".join(fold(entry)) + suffix
