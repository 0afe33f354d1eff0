"""Test that pseudonyms are format-preserving, consistent and reversible. All PII is synthetic."""

import re
from datetime import date, datetime
from ipaddress import IPv4Address

import pytest

from boardwatch.llm import pseudonyms, queries
from boardwatch.llm.feistel import Feistel
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_doc_ids
from tests.support import sort_rows, collect_sorted

KEY = b"made up for the tests"
PII_SAMPLES = {
    "Ann.Lee7@mail.example.com": "email",
    "éloïse@mail.example.com": "email",
    "+1 (212) 555-0100": "phone",
    "212-555-0100": "phone",
    "+49 30 1234567": "phone",
    "192.0.2.41": "ip_address",
    "4111111111111111": "card_or_account",
    "4111 1111 1111 1111": "card_or_account",
    "4111111111111112": "card_or_account",
    "DE89 3704 0044 0532 0130 00": "iban",
    "123-45-6789": "social_security",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
}
NON_PII_TEXT = (
    "2023-02-29 300.1.2.3 1.2.3.4.5 000-12-3456 DE00370400440532013000 v 2.0 a@b 12345"
)


@pytest.fixture(scope="module")
def changed(spark):
    rows = with_doc_ids(f"(See {value}.)" for value in PII_SAMPLES)
    result = collect_sorted(pseudonyms.pseudonymize(documents(spark, rows), KEY))
    for (value, kind), (_, text, findings) in zip(PII_SAMPLES.items(), result):
        assert findings == [{"kind": kind, "start": 5, "end": 5 + len(value)}]
        assert text.startswith("(See ") and text.endswith(".)")
    return {value: text[5:-2] for value, (_, text, _) in zip(PII_SAMPLES, result)}


def shape(text):
    return [
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    ]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(number)))
    return sum(map(int, doubled)) % 10 == 0


@pytest.mark.parametrize("size", [1, 2, 3, 10, 256, 1000])
def test_cipher_is_invertible_permutation(size):
    ciphertexts = [Feistel(KEY).permute(value, size, "tweak") for value in range(size)]
    assert sorted(ciphertexts) == list(range(size))
    assert [
        Feistel(KEY, True).permute(ciphertext, size, "tweak")
        for ciphertext in ciphertexts
    ] == sorted(ciphertexts)


def test_cipher_output_depends_on_key_and_tweak():
    key_tweak_pairs = [(KEY, "a"), (KEY, "b"), (b"another key", "a")]
    assert (
        len({Feistel(key).permute(5, 10**12, tweak) for key, tweak in key_tweak_pairs})
        == 3
    )


def test_pseudonyms_change_values_and_preserve_formats(changed):
    for value, pseudonym in changed.items():
        assert pseudonym != value and shape(pseudonym) == shape(value)
    assert IPv4Address(changed["192.0.2.41"])
    assert passes_luhn(changed["4111111111111111"]) and not passes_luhn(
        changed["4111111111111112"]
    )
    iban = extract_digits(changed["DE89 3704 0044 0532 0130 00"])
    assert int(iban[2:] + "1314" + iban[:2]) % 97 == 1


def test_pseudonyms_are_consistent_across_formats(changed):
    assert extract_digits(changed["+1 (212) 555-0100"]) == "1" + extract_digits(
        changed["212-555-0100"]
    )
    assert extract_digits(changed["4111 1111 1111 1111"]) == changed["4111111111111111"]
    assert (
        len({changed[value].split("@")[1] for value in PII_SAMPLES if "@" in value})
        == 1
    )
    expected_date = date.fromisoformat(changed["2024-02-29"])
    assert datetime.strptime(changed["29.02.2024"], "%d.%m.%Y").date() == expected_date
    assert datetime.strptime(changed["02/29/2024"], "%m/%d/%Y").date() == expected_date


def test_edge_case_rows_and_non_pii_text_are_unchanged(spark):
    rows = EDGE_CASE_ROWS + with_doc_ids(
        [NON_PII_TEXT, "1" * 200_000, "a.1" * 100_000, "a@" * 50_000]
    )
    result_df = pseudonyms.pseudonymize(documents(spark, rows, "findings"), KEY)
    assert collect_sorted(result_df) == sort_rows((*row, []) for row in rows)
    assert pseudonyms.pseudonymize(documents(spark, []), KEY).collect() == []


def test_depseudonymize_restores_original_texts(spark, sample_texts):
    rows = with_doc_ids(
        [*sample_texts, " ".join(PII_SAMPLES), ", ".join(reversed(PII_SAMPLES))]
    )
    pseudonymized_df = pseudonyms.pseudonymize(documents(spark, rows), KEY)
    assert (
        collect_sorted(
            pseudonyms.depseudonymize(pseudonymized_df, KEY), "doc_id", "text"
        )
        == rows
    )


def test_replaces_all_email_addresses_in_sample_corpus(spark, sample_dir, sample_texts):
    emails = re.findall(r"\S+@\S+", " ".join(sample_texts))
    texts = collect_sorted(queries.pseudonymized_documents(spark, sample_dir), "text")
    assert emails and not any(email in text for email in emails for (text,) in texts)
