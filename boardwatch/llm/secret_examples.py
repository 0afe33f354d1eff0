"""Generate labelled training data for use until reviewed findings exist. All values are fake."""

import random
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from boardwatch.llm.secret_candidates import candidates

NUM_EXAMPLES = 8000

# Common variable names for credentials and for non-secret values.
_SECRET_NAMES = (
    "access_token api_key apiKey auth auth_token client_secret credentials key passphrase passwd "
    "password private_key pwd secret secret_key token token"
).split()
_NON_SECRET_NAMES = (
    "account build checksum class commit digest etag file hash id image integrity label name order "
    "public_key request_id revision sha title trace type uuid version"
).split()
# Names for user-chosen passwords, names that only resemble credentials, and placeholder values.
_PASSWORD_NAMES = (
    "db_pass pass passphrase passwd password password pw pwd secret".split()
)
_SIMILAR_NAMES = (
    "author bypass keyboard keywords passenger primary_key sort_key tokenizer".split()
)
_PLACEHOLDERS = (
    "None null nil true false required optional string str hidden getpass() os.environ "
    "self.password args.token $PASSWORD <password> %s ..."
).split()
_PROMPTS = (
    "enter your password",
    "your secret here",
    "password is required",
    "must not be empty",
    "invalid or expired token",
    "replace with your key",
)
# Common source code words that a prose corpus may lack.
CODE_WORDS = (
    "access change config default dummy enter example factory handler here insert local manager "
    "password placeholder redacted replace request sample secret server service string test token "
    "user value your"
).split()
# Templates for key-value assignments and for lines that embed an unnamed credential.
_QUOTED_TEMPLATES = ('{} = "{}"', "{} = '{}'", '"{}": "{}",')
_ASSIGNMENT_TEMPLATES = (*_QUOTED_TEMPLATES, "{}: {}", "{}={}", "{} = {}", "{} {}")
_SECRET_LINE_TEMPLATES = (
    "Authorization: Bearer {}",
    "postgres://admin:{}@db",
    "https://user:{}@host",
)
_PEM_TEMPLATE = "-----BEGIN {0}-----\n{1}\n-----END {0}-----"
# Paths that are likely and unlikely to contain real credentials.
_HIGH_RISK_PATHS = (
    ".env",
    "config/production.yml",
    "deploy/secrets.json",
    "app/settings.py",
)
_LOW_RISK_PATHS = (
    "package-lock.json",
    "docs/example.md",
    "tests/fixtures.py",
    "CHANGELOG.md",
)

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
# Published token formats: prefix, alphabet and length.
_PREFIXED_TOKEN_FORMATS = (
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("AIza", _ALPHANUMERIC + "-_", 35),
    ("eyJ", _ALPHANUMERIC + "-_", 120),
    ("ghp_", _ALPHANUMERIC, 36),
    ("sk-", _ALPHANUMERIC, 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC + "-", 48),
)


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], num_examples: int = NUM_EXAMPLES
) -> DataFrame:
    """Generate about ``num_examples`` rows of (value, before, after, path, is_secret).

    Credentials and hard negatives are embedded in lines of ``dictionary`` words, then extracted by
    the same candidate search used on real texts. The output is deterministic.
    """
    generator = _ExampleGenerator([*dictionary] or CODE_WORDS)
    rows = []
    for i in range(num_examples):
        is_secret = i % 2 == 0
        line, value = generator.secret() if is_secret else generator.look_alike()
        for _, candidate in candidates(
            generator.among_words(line), generator.path(is_secret)
        ):
            contains_value = value.lower() in candidate.value.lower()
            rows.append(
                candidate._asdict() | {"is_secret": is_secret and contains_value}
            )
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _ExampleGenerator(random.Random):
    def __init__(self, words: Sequence[str]):
        super().__init__(0)
        self._words = words

    def secret(self) -> tuple[str, str]:
        if self.random() < 0.3:
            value = self._chosen_password()
            names = self.choice([_PASSWORD_NAMES, _PASSWORD_NAMES, _SECRET_NAMES])
            return self._assigned(names, value), value
        format_draw = self.random()
        if format_draw < 0.05:
            body = self._string(_BASE64, self.randint(64, 1600))
            return (
                _PEM_TEMPLATE.format(
                    self.choice(["PRIVATE KEY", "RSA PRIVATE KEY"]), body
                ),
                body,
            )
        if format_draw < 0.3:
            prefix, alphabet, length = self.choice(_PREFIXED_TOKEN_FORMATS)
            value = prefix + self._string(alphabet, length)
            return self.choice([value, self._assigned(_SECRET_NAMES, value)]), value
        value = self._password() if self.random() < 0.2 else self._random_value()
        if format_draw < 0.4:
            return self.choice(_SECRET_LINE_TEMPLATES).format(value), value
        return self._assigned(_SECRET_NAMES, value), value

    def look_alike(self) -> tuple[str, str]:
        if self.random() < 0.2:
            value = self.choice([*_PLACEHOLDERS, *_PROMPTS])
            return self._assigned([*_SECRET_NAMES, *_PASSWORD_NAMES], value), value
        if self.random() < 0.1:
            value = self._chosen_password()
            return self._assigned(_SIMILAR_NAMES, value), value
        format_draw = self.random()
        if format_draw < 0.05:
            body = self._string(_BASE64, self.randint(64, 1600))
            return (
                _PEM_TEMPLATE.format(self.choice(["PUBLIC KEY", "CERTIFICATE"]), body),
                body,
            )
        if format_draw < 0.25:
            mask = self.choice("xX*0") * self.randint(6, 40)
            value = self.choice(
                [mask, self._identifier(), "${" + self._identifier().upper() + "}"]
            )
            return self._assigned(_SECRET_NAMES, value), value
        number = self._string(string.digits, self.randint(8, 24))
        digest = self._string(_HEX, self.choice([32, 40, 64]))
        value = self.choice(
            [number, digest, self._identifier(), self._identifier() + number[:2]]
        )
        if format_draw < 0.6:
            return value, value
        value = self.choice([value, self._random_value()])
        return self._assigned(_NON_SECRET_NAMES, value), value

    def among_words(self, line: str) -> str:
        before, after = (
            self.choices(self._words, k=self.randint(0, 4)) for _ in range(2)
        )
        text = " ".join([*before, line, *after])
        return text.upper() if self.random() < 0.1 else text

    def path(self, is_secret: bool) -> str:
        if self.random() < 0.6:
            return ""
        return self.choice(
            _HIGH_RISK_PATHS if is_secret == (self.random() < 0.75) else _LOW_RISK_PATHS
        )

    def _assigned(self, names: Sequence[str], value: str) -> str:
        templates = _QUOTED_TEMPLATES if " " in value else _ASSIGNMENT_TEMPLATES
        return self.choice(templates).format(self.choice(names), value)

    def _string(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))

    def _random_value(self) -> str:
        if self.random() < 0.1:
            return "-".join(self._string(_HEX, length) for length in (8, 4, 4, 4, 12))
        alphabet = self.choice([_HEX, _ALPHANUMERIC, _BASE64])
        return self._string(alphabet, self.choice([16, 20, 24, 32, 40, 48, 64]))

    def _password(self) -> str:
        body = self._string(_ALPHANUMERIC + "!#$%*", self.randint(8, 18))
        return body + self.choice(string.digits)

    def _chosen_password(self) -> str:
        words = [self._word() for _ in range(self.randint(2, 5))]
        digits = self._string(string.digits, self.randint(1, 4))
        short_code = self._string(
            self.choice([string.digits, _ALPHANUMERIC]), self.randint(3, 7)
        )
        value = self.choice(
            [words[0], words[0] + digits, short_code, "".join(words), " ".join(words)]
        )
        return self.choice(
            [value, value, value.capitalize(), value + self.choice("!?#")]
        )

    def _word(self) -> str:
        """Return a random dictionary word or a generated pseudoword."""
        alphabets = ["bcdfghklmnprstvw", "aeiou"] * 4
        pseudoword = "".join(map(self.choice, alphabets[: self.randint(3, 8)]))
        return self.choice([self.choice(self._words), pseudoword])

    def _identifier(self) -> str:
        words = self.choices(
            self.choice([self._words, CODE_WORDS]), k=self.randint(1, 4)
        )
        return self.choice(
            ["_".join(words), "-".join(words), "".join(map(str.title, words))]
        )
