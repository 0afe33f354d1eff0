"""Match weighted terms against text that has been normalized to remove obfuscation."""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa

# Map Cyrillic and Greek homoglyphs, and leetspeak digits and symbols, to Latin letters.
_HOMOGLYPHS = dict(zip("авеікмнорстухѕјԁαβεικνορτυχ", "abeikmhopctyxsjdabeikvoptux"))
_LEET_TRANSLATION = str.maketrans("01345789@$!", "oieastbgasi")
_LEET_RUN_PATTERN = re.compile("[0-9@$!]+")
_MAX_LEET_RUN = 2
_INVISIBLE_CATEGORIES = ("Mn", "Cf")

STEM_WILDCARD = "*"
_EXCEPTION = -1
# Smoothing added to each text's word count, so one match cannot dominate a very short text's score.
_PRIOR_WORDS = 50


def normalize_texts(texts: Sequence[str]) -> list[str]:
    """Lowercase texts, strip accents, decode homoglyphs and leetspeak, and single-space the words."""
    padded = [f" {_LEET_RUN_PATTERN.sub(_decode_leet_run, text)} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    lookup = np.zeros(code_points.max(initial=0) + 1, np.int32)
    for code_point in [
        *range(min(128, len(lookup))),
        *np.unique(code_points[code_points >= 128]).tolist(),
    ]:
        lookup[code_point] = _normalize_character(chr(code_point))
    code_points = lookup[code_points]
    # Delimit texts with a newline, which character normalization never produces.
    code_points[np.cumsum([len(text) for text in padded], dtype=np.int64) - 1] = ord(
        "\n"
    )
    code_points = code_points[code_points != 0]
    is_space = code_points == ord(" ")
    code_points = code_points[~(is_space & np.roll(is_space, 1))]
    return [
        text.strip(" ")
        for text in code_points.tobytes().decode("utf-32-le").split("\n")[:-1]
    ]


def _decode_leet_run(run: re.Match) -> str:
    """Decode a short leetspeak run within a word, preserving numbers and trailing punctuation."""
    text, symbols = run.string, run[0]
    after_letter = text[run.start() - 1 : run.start()].isalpha()
    before_letter = text[run.end() : run.end() + 1].isalpha()
    leet_chars = symbols if after_letter and before_letter else symbols.strip("!")
    if len(leet_chars) > _MAX_LEET_RUN + (after_letter and before_letter):
        return symbols
    continues_word = after_letter and symbols.startswith(leet_chars)
    is_in_word = continues_word or (before_letter and symbols.endswith(leet_chars))
    return (
        symbols.replace(leet_chars, leet_chars.translate(_LEET_TRANSLATION))
        if is_in_word
        else symbols
    )


def _normalize_character(character: str) -> int:
    """Return the normalized code point: 0 if invisible, or a space if not alphanumeric."""
    if unicodedata.category(character) in _INVISIBLE_CATEGORIES:
        return 0
    base, *rest = unicodedata.normalize("NFKD", character).lower()
    if not all(map(unicodedata.combining, rest)):
        base = character.lower()[0]
    return ord(_HOMOGLYPHS.get(base, base) if base.isalnum() else " ")


@dataclass(frozen=True)
class Lexicon:
    """A lexicon of weighted terms: whole words, phrases, or stems that end in ``*``.

    Matches contained in one of the ``exceptions`` are ignored. A text's toxicity log odds are
    ``bias`` plus its total match weight divided by the square root of its smoothed word count.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        rows, term_ids, values = self.hits(texts)
        weights = np.fromiter(self.weights.values(), float)
        log_odds = self.bias + np.bincount(rows, weights[term_ids] * values, len(texts))
        return pa.array(logistic(log_odds))

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, term index and length-normalized value of each match.

        A single Aho-Corasick scan finds both terms and exceptions.
        """
        normalized = [f" {text} " for text in normalize_texts(texts.to_pylist())]
        matches = (
            self._automaton.iter("".join(normalized)) if len(self._automaton) else ()
        )
        spans = [(end - length, end, term_id) for end, (length, term_id) in matches]
        starts, ends, term_ids = np.array(sorted(spans), np.int64).reshape(-1, 3).T
        is_exception = term_ids == _EXCEPTION
        max_exception_ends = np.append(-1, np.maximum.accumulate(ends[is_exception]))
        is_valid = (
            ends
            > max_exception_ends[starts[is_exception].searchsorted(starts, "right")]
        )
        rows = np.cumsum([len(text) for text in normalized]).searchsorted(
            ends[is_valid], "right"
        )
        word_counts = np.array([text.count(" ") - 1 for text in normalized])
        return rows, term_ids[is_valid], 1 / np.sqrt(word_counts[rows] + _PRIOR_WORDS)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        entries = [*self.weights, *self.exceptions]
        patterns = {
            f" {normalized}" + ("" if entry.endswith(STEM_WILDCARD) else " "): index
            for index, (entry, normalized) in enumerate(
                zip(entries, normalize_texts(entries))
            )
            if normalized
        }
        # "1" is normalized to "i", but leetspeak also uses it for "l".
        variants = {
            pattern.replace("l", "i"): index for pattern, index in patterns.items()
        }
        for pattern, index in (variants | patterns).items():
            term_id = index if index < len(self.weights) else _EXCEPTION
            automaton.add_word(pattern, (len(pattern), term_id))
        automaton.make_automaton()
        return automaton


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))
