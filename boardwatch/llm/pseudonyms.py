"""Replace PII with keyed, format-preserving pseudonyms.

Each value is validated, ranked among all valid values of its format, and mapped through a Feistel
permutation of those ranks. Pseudonyms therefore remain valid, are deterministic across documents
and runs, and never collide, without requiring a shuffle or a lookup table.
"""

import re
import unicodedata
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.llm.documents import apply_text_udf
from boardwatch.llm.feistel import Feistel

# Regex for each kind of PII. Order matters: the first matching pattern takes precedence.
_PII_PATTERNS_BY_KIND = {
    "email": r"(?<![.%+-])[\w.%+-]+@(?:[\w-]+\.)+[A-Za-z]{2,}",
    "iban": r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){1,2}(?: [0-9]{4}){1,6}"
    r"(?: [0-9]{1,3})?)",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4}",
    "ip_address": r"(?<![0-9]\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.[0-9])",
    "social_security": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "card_or_account": r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
    "phone": r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    r"|\+[0-9]{1,3}(?: ?\([0-9]{1,4}\))?(?:[ -]?[0-9]){6,12}",
}
_PII_PATTERN = re.compile(
    r"(?<!\w)(?:"
    + "|".join(
        f"(?P<{kind}>{pattern})" for kind, pattern in _PII_PATTERNS_BY_KIND.items()
    )
    + r")(?=T[0-9]|\W|$)"
)
_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()
_DATE_FIELDS = {
    "-": ("year", "month", "day"),
    ".": ("day", "month", "year"),
    "/": ("month", "day", "year"),
}
_OCTETS_BY_DIGITS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_NATIONAL_PHONE_DIGITS = 10

_FINDING_ARROW_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_RESULT_ARROW_TYPE = pa.struct(
    [("text", pa.string()), ("findings", pa.list_(_FINDING_ARROW_TYPE))]
)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize PII in ``text`` and record each match in ``findings`` as (kind, start, end).

    Supports email addresses, phone numbers, IPv4 addresses, card and account numbers, IBANs, US
    social security numbers, and numeric dates from 1900 to 2099. Text length is preserved, and
    offsets are in code points. Matches that fail validation, such as 30 February, are unchanged.
    Null text stays null and has no findings. Anyone with ``key`` can recover the original values.
    """
    return _rewrite_pii(docs, Feistel(key))


def depseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key."""
    return _rewrite_pii(docs, Feistel(key, inverse=True))


def _rewrite_pii(docs: DataFrame, cipher: Feistel) -> DataFrame:
    result = apply_text_udf(
        partial(_rewrite_texts, _Formats(cipher)),
        "struct<text:string,findings:array<struct<kind:string,start:int,end:int>>>",
    )
    return docs.withColumns(
        {"text": F.coalesce(result.text, "text"), "findings": result.findings}
    )


def _rewrite_texts(formats: "_Formats", texts: pa.Array) -> pa.Array:
    """Rewrite PII in a batch. Unchanged texts are returned as null to avoid serializing them."""
    results = [(None, [])] * len(texts)
    for row in np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]")):
        text = texts[row].as_py()
        parts = []
        findings = []
        last_end = 0
        for match in _PII_PATTERN.finditer(text):
            if pseudonym := getattr(formats, match.lastgroup)(match[0]):
                parts += [text[last_end : match.start()], pseudonym]
                findings.append((match.lastgroup, *match.span()))
                last_end = match.end()
        if findings:
            results[row] = "".join([*parts, text[last_end:]]), findings
    return pa.array(results, _RESULT_ARROW_TYPE)


class _Formats:
    """One method per kind of PII. Each returns the pseudonym, or None for an invalid value."""

    def __init__(self, cipher: Feistel):
        self._cipher = cipher
        self._alphabets: dict[str, str] = {}

    def email(self, value: str) -> str:
        """Permute each part separately, so addresses in the same domain still share a domain."""
        mailbox, domain = value.split("@")
        *labels, tld = domain.split(".")
        labels = [self._letters(label, "domain") for label in labels]
        return self._letters(mailbox, "mailbox") + "@" + ".".join([*labels, tld])

    def iban(self, value: str) -> str | None:
        country, account = value[:2], value[4:]
        if value[2:4] != _iban_check_digits(country, account):
            return None
        account = _replace_digits(
            account, self._digits(_extract_digits(account), f"iban {country}")
        )
        return country + _iban_check_digits(country, account) + account

    def date(self, value: str) -> str | None:
        """Map a date to the same replacement date regardless of its format."""
        separator = value.strip("0123456789")[0]
        fields = _DATE_FIELDS[separator]
        try:
            ordinal = date(
                **dict(zip(fields, map(int, value.split(separator))))
            ).toordinal()
        except ValueError:
            return None
        if not _FIRST_DAY <= ordinal <= _LAST_DAY:
            return None
        [ordinal] = self._choices([ordinal], [range(_FIRST_DAY, _LAST_DAY + 1)], "date")
        return separator.join(
            f"{getattr(date.fromordinal(ordinal), field):02}" for field in fields
        )

    def ip_address(self, value: str) -> str | None:
        octets = [int(octet) for octet in value.split(".")]
        valid_ranges = [_OCTETS_BY_DIGITS[len(octet)] for octet in value.split(".")]
        if not all(
            octet in valid_range for octet, valid_range in zip(octets, valid_ranges)
        ):
            return None
        return ".".join(map(str, self._choices(octets, valid_ranges, "ip address")))

    def social_security(self, value: str) -> str | None:
        digits = _extract_digits(value)
        if not _is_valid_ssn(digits):
            return None
        while True:
            digits = self._digits(digits, "social security")
            if _is_valid_ssn(digits):
                return _replace_digits(value, digits)

    def card_or_account(self, value: str) -> str:
        """Preserve the Luhn checksum, so valid cards stay valid and other numbers stay invalid."""
        digits = _extract_digits(value)
        body = self._digits(digits[:-1], "card")
        return _replace_digits(
            value, f"{body}{(_luhn_sum(digits) - _luhn_sum(body + '0')) % 10}"
        )

    def phone(self, value: str) -> str | None:
        """Permute only the last ten digits, so a number maps the same way with or without +1."""
        digits = _extract_digits(value)
        if not 8 <= len(digits) <= 15:
            return None
        prefix_len = max(len(digits) - _NATIONAL_PHONE_DIGITS, value.startswith("+"))
        return _replace_digits(
            value, digits[:prefix_len] + self._digits(digits[prefix_len:], "phone")
        )

    def _digits(self, digits: str, tweak: str) -> str:
        return "".join(self._choices(digits, ["0123456789"] * len(digits), tweak))

    def _letters(self, word: str, tweak: str) -> str:
        """Permute a word in 64-character blocks to keep the encoded integers small."""
        blocks = (word[start : start + 64] for start in range(0, len(word), 64))
        return "".join(
            "".join(self._choices(block, list(map(self._alphabet, block)), tweak))
            for block in blocks
        )

    def _alphabet(self, char: str) -> str:
        """Return the letters or digits in the same Unicode category and 128-code-point block."""
        if not char.isalnum():
            return char
        if char not in self._alphabets:
            block_start = ord(char) // 128 * 128
            category = unicodedata.category(char)
            block = map(chr, range(block_start, block_start + 128))
            same_category = (
                other for other in block if unicodedata.category(other) == category
            )
            self._alphabets[char] = "".join(same_category)
        return self._alphabets[char]

    def _choices(self, values, alphabets, tweak: str) -> list:
        """Encode one value per alphabet as a mixed-radix integer, permute it, and decode it."""
        rank, domain_size = 0, 1
        for value, alphabet in zip(values, alphabets):
            rank = rank + domain_size * alphabet.index(value)
            domain_size = domain_size * len(alphabet)
        rank = self._cipher.permute(rank, domain_size, tweak)
        permuted = []
        for alphabet in alphabets:
            rank, index = divmod(rank, len(alphabet))
            permuted.append(alphabet[index])
        return permuted


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(template: str, digits: str) -> str:
    replacements = iter(digits)
    return re.sub("[0-9]", lambda _: next(replacements), template)


def _luhn_sum(digits: str) -> int:
    doubled = (
        int(digit) << (position % 2) for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in doubled)


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(str(int(char, 36)) for char in account.replace(" ", "") + country)
    return f"{98 - int(number + '00') % 97:02}"


def _is_valid_ssn(digits: str) -> bool:
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0
