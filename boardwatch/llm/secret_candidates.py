"""Find candidate credentials in text and extract their features for a random forest classifier."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import log2
from typing import NamedTuple

import ahocorasick

CONTEXT_CHARS = 48
MIN_DICTIONARY_LETTERS = 4
FEATURES = (
    "length",
    "entropy",
    "transition_share",
    "digit_share",
    "upper_share",
    "hex_share",
    "sign_share",
    "space_share",
    "dictionary_coverage",
    "prefix",
    "nearest_word",
    "best_word_before",
    "worst_word_before",
    "words_after",
    "path",
    "worst_word_inside",
    "in_address",
)

# Every text with a candidate matches this much cheaper pattern.
PREFILTER_PATTERN = "[0-9=:]|[a-z][A-Z]|[A-Z]{16}|-----BEGIN"
# Alternatives, in order: a PEM block body, a password in a URL, a quoted assigned value, an
# unquoted assigned value containing a digit, and a long token with a digit or unusual casing.
_CANDIDATE_PATTERN = re.compile(
    r"""-----BEGIN[A-Z ]{1,40}-----\s{1,8}([A-Za-z0-9+/][A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])
    | ://[^\s:/@]+:([^\s:/@]+)@
    | [=:][ \t]{0,4}["']([^\s"']{6,})["']
    | [=:][ \t]{0,4}(?=[^\s"'=:,;&]*[0-9])(?!//)([^\s"'=:,;&]{8,}={0,2})
    | (?<![\w+/-])(?=[A-Za-z_+/-]*?(?:[0-9]|[a-z][A-Z]|[A-Z]{16}))
      ([\w+/-]{16,}(?:\.[\w-]{8,}){0,2}(?:={1,2}(?![\w"'=]))?)(?![\w+/=-])""",
    re.VERBOSE | re.ASCII,
)
# Any value assigned to a credential-like name is also a candidate. Quoted values end at the closing
# quote or end of line. Unquoted values end at whitespace or the separator before the next setting.
_CREDENTIAL_NAME_PATTERN = re.compile(
    "pass|pwd|pw$|secret|token|key|cred|auth", re.IGNORECASE
)
_ASSIGNMENT_PATTERN = re.compile(
    r"""(?<![\w.-])([\w.-]+)["'\]]{0,2}[ \t]*(?::=|=>|=+|:)[ \t]*"""
)
_VALUE_PATTERN = re.compile(
    r"""(?:"{3}|")((?:\\.|[^"\r\n])*)
    | (?:'{3}|')((?:\\.|[^'\r\n])*)
    | (?!-----BEGIN)((?:(?!["']?[,;&]?(?:\s|$)|[,;&]["']?[\w.-]+["']?[=:])\S)+)""",
    re.VERBOSE,
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NEIGHBOURS = 3
_PREFIX_CHARS = 3


class Candidate(NamedTuple):
    """A potential secret, its surrounding context, and the path or source of its document."""

    value: str
    before: str
    after: str
    path: str

    def cues(self) -> list[list[str]]:
        """Return cues (lowercase tokens tagged with their location), grouped by location.

        The groups are the value's prefix, preceding words (nearest first), following words, words
        in the path and words in the value.
        """
        groups = {
            "prefix": [self.value[:_PREFIX_CHARS]],
            "before": _WORD_PATTERN.findall(self.before)[: -_NEIGHBOURS - 1 : -1],
            "after": _WORD_PATTERN.findall(self.after)[:_NEIGHBOURS],
            "path": _WORD_PATTERN.findall(self.path),
            "inside": [
                word
                for word in _WORD_PATTERN.findall(self.value)
                if len(word) >= _PREFIX_CHARS
            ],
        }
        return [
            [f"{location} {word.lower()}" for word in words]
            for location, words in groups.items()
        ]


def candidates(text: str, path: str) -> Iterator[tuple[int, Candidate]]:
    """Yield (start offset, candidate) in text order. Assigned values may overlap other matches."""
    spans = {match.span(match.lastindex) for match in _CANDIDATE_PATTERN.finditer(text)}
    for start, end in sorted(spans.union(_find_credential_value_spans(text))):
        before = text[max(0, start - CONTEXT_CHARS) : start]
        yield start, Candidate(
            text[start:end], before, text[end : end + CONTEXT_CHARS], path
        )


def _find_credential_value_spans(text: str) -> Iterator[tuple[int, int]]:
    if "=" not in text and ":" not in text:
        return
    pos = 0
    while assignment := _ASSIGNMENT_PATTERN.search(text, pos):
        pos = assignment.end()
        if _CREDENTIAL_NAME_PATTERN.search(assignment[1]) and (
            value_match := _VALUE_PATTERN.match(text, pos)
        ):
            pos = value_match.end()
            if value_match[value_match.lastindex]:
                yield value_match.span(value_match.lastindex)


@dataclass(frozen=True)
class FeatureExtractor:
    """Converts candidates to feature vectors.

    ``dictionary`` lists common words. ``cue_scores`` maps each cue to how strongly it indicates a
    secret.
    """

    dictionary: Sequence[str]
    cue_scores: Mapping[str, float]

    def features(self, candidate: Candidate) -> list[float]:
        """Return the feature vector in ``FEATURES`` order. Cues unseen in training score 0."""
        value = candidate.value
        length = max(1, len(candidate.value))
        char_classes = [_character_class(character) for character in value]
        prefix_scores, before_scores, after_scores, path_scores, value_scores = (
            [self.cue_scores.get(cue, 0.0) for cue in group] or [0.0]
            for group in candidate.cues()
        )
        return [
            len(value),
            -sum(
                count / length * log2(count / length)
                for count in Counter(value).values()
            ),
            sum(a != b for a, b in pairwise(char_classes)) / length,
            char_classes.count("digit") / length,
            char_classes.count("upper") / length,
            sum(character in "0123456789abcdef" for character in value.lower())
            / length,
            char_classes.count("sign") / length,
            value.count(" ") / length,
            self._letters_in_words(value.lower()) / length,
            prefix_scores[0],
            before_scores[0],
            max(before_scores),
            min(before_scores),
            sum(after_scores),
            sum(path_scores),
            min(value_scores),
            float(candidate.before.endswith(":") and candidate.after.startswith("@")),
        ]

    def _letters_in_words(self, value: str) -> int:
        matches = self._automaton.iter(value) if self.dictionary else ()
        return len(
            {end - offset for end, length in matches for offset in range(length)}
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in self.dictionary:
            automaton.add_word(word)
        automaton.make_automaton()
        return automaton


def _character_class(character: str) -> str:
    if character.isalpha():
        return "upper" if character.isupper() else "lower"
    return "digit" if character.isdigit() else "sign"
