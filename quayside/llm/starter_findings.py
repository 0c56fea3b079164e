"""Synthetic findings for training the secret filter until real labelled data is available.

All values come from a seeded random generator and mimic publicly documented credential formats or common false
positives. None of them is, or ever was, a real credential.
"""

from __future__ import annotations

import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.constants import constant_table
from quayside.llm.secret_scan import CONTEXT_CHARS, DICTIONARY

FINDING_COLUMNS = {
    "value": "string",
    "before": "string",
    "after": "string",
    "path": "string",
    "is_secret": "boolean",
}

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"

_SECRET_KEY_NAMES = """token api_key apiKey secret client_secret password DB_PASSWORD passwd pwd access_token auth_token
    AWS_SECRET_ACCESS_KEY private_key SECRET_KEY credentials x-api-key key auth""".split()
_BENIGN_KEY_NAMES = """sha256 sha1 md5 checksum digest commit etag uuid request_id id trace_id version integrity
    public_key revision build color class order file_name hash session_name note author""".split()
_ASSIGNMENT_TEMPLATES = [
    ('{} = "', '"'),
    ("{} = '", "'"),
    ("{}=", ""),
    ('"{}": "', '",'),
    ("{}: ", ""),
    ("{} = ", ";"),
]
_PATHS = [
    "",
    "web",
    "src/app.py",
    ".env",
    "config/settings.yml",
    "tests/test_api.py",
    "docs/README.md",
    "yarn.lock",
]


def generate_starter_findings(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` findings ``(value, before, after, path, is_secret)``, 40% of them labelled as secrets."""
    generator = _FindingGenerator(seed)
    return constant_table(
        spark, FINDING_COLUMNS, (generator.finding(i % 5 < 2) for i in range(count))
    )


class _FindingGenerator(Random):
    def finding(self, is_secret: bool) -> tuple[str, str, str, str, bool]:
        value, prefix, suffix = self.secret() if is_secret else self.look_alike()
        return (
            value,
            (self.prose() + prefix)[-CONTEXT_CHARS:],
            suffix + self.prose(),
            self.choice(_PATHS),
            is_secret,
        )

    def secret(self) -> tuple[str, str, str]:
        """Generate a synthetic secret and its surrounding text as ``(value, prefix, suffix)``."""
        return self.choice(
            [
                (self.vendor_token(), " ", " "),
                (
                    self.vendor_token(),
                    *self.assignment(_SECRET_KEY_NAMES + _BENIGN_KEY_NAMES),
                ),
                (self.hexadecimal(), *self.assignment(_SECRET_KEY_NAMES)),
                (self.opaque(), *self.assignment(_SECRET_KEY_NAMES)),
                (self.password(), *self.assignment(_SECRET_KEY_NAMES)),
                (self.opaque(), "Authorization: Bearer ", "\n"),
                (
                    self.chars(_BASE62, 6, 24),
                    f"postgres://{self.word(2)}:",
                    f"@{self.word(3)}.example.com",
                ),
            ]
        )

    def look_alike(self) -> tuple[str, str, str]:
        long_word = self.choice([str.lower, str.lower, str.upper, str.title])(
            self.word(self.randint(7, 10))
        )
        digits = self.chars(string.digits, 16, 20)
        return self.choice(
            [
                (long_word, " ", " "),
                (long_word, *self.assignment(_BENIGN_KEY_NAMES)),
                (
                    self.choice(
                        [digits, "-".join(digits[i : i + 4] for i in range(0, 16, 4))]
                    ),
                    " ",
                    " ",
                ),
                (
                    self.hexadecimal(),
                    self.choice([" ", "commit ", "sha256 ", "/"]),
                    " ",
                ),
                (self.opaque(), *self.assignment(_BENIGN_KEY_NAMES)),
                (self.chars(_BASE64, 60, 400), "data:image/png;base64,", '"'),
                (self.identifier(), " ", self.choice([" ", "(", " = ", "="])),
                (
                    self.identifier(),
                    *self.assignment(_SECRET_KEY_NAMES + _BENIGN_KEY_NAMES),
                ),
                (self.placeholder(), *self.assignment(_SECRET_KEY_NAMES)),
                (
                    f"https://{self.word(3)}.example.com/{self.word(2)}",
                    *self.assignment(["url", "token_url"]),
                ),
                (self.word(3), "mailto:", "@example.com"),
            ]
        )

    def assignment(self, key_names: list[str]) -> tuple[str, str]:
        prefix, suffix = self.choice(_ASSIGNMENT_TEMPLATES)
        return prefix.format(self.choice(key_names)), suffix

    def vendor_token(self) -> str:
        key_body = "\n".join(
            self.chars(_BASE64, 64, 64) for _ in range(self.randint(1, 8))
        )
        key_type = self.choice(["", "RSA ", "EC ", "OPENSSH "]) + "PRIVATE KEY"
        return self.choice(
            [
                self.choice(["AKIA", "ASIA"])
                + self.chars(string.ascii_uppercase + "234567", 16, 16),
                self.choice(["ghp_", "gho_", "hf_", "npm_", "AIza", "sk-"])
                + self.chars(_BASE62, 34, 48),
                self.choice(["sk_live_", "glpat-"]) + self.chars(_BASE62, 20, 24),
                f"xoxb-{self.chars(string.digits, 10, 12)}-{self.chars(_BASE62, 24, 24)}",
                ".".join(
                    [
                        "eyJ" + self.chars(_BASE62, 20, 40),
                        "eyJ" + self.chars(_BASE62, 30, 120),
                        self.opaque(),
                    ]
                ),
                f"-----BEGIN {key_type}-----\n{key_body}\n-----END {key_type}-----",
            ]
        )

    def hexadecimal(self) -> str:
        length = self.choice([32, 40, 40, 64])
        uuid = "-".join(
            self.chars(_HEX, group_length, group_length)
            for group_length in (8, 4, 4, 4, 12)
        )
        return uuid if self.random() < 0.2 else self.chars(_HEX, length, length)

    def opaque(self) -> str:
        return self.choice(
            [
                self.hexadecimal(),
                self.chars(_BASE62, 16, 64),
                self.chars(_BASE64, 30, 86) + "=",
            ]
        )

    def password(self) -> str:
        weak_password = (
            self.word(3).title()
            + self.chars(string.digits, 2, 4)
            + self.chars("!#%*", 0, 1)
        )
        return self.choice([weak_password, self.chars(_BASE62 + "!#%*@", 8, 20)])

    def identifier(self) -> str:
        words = self.sample(DICTIONARY, self.randint(3, 5))
        joined = self.choice("_-./").join(words)
        return self.choice(
            [joined, joined.upper(), words[0] + "".join(map(str.title, words[1:]))]
        )

    def placeholder(self) -> str:
        name = self.choice(_SECRET_KEY_NAMES)
        filler = self.choice("x0*X") * self.randint(8, 40)
        return self.choice(
            [
                f"your_{name}_here",
                f"${{{name.upper()}}}",
                f"example-{name}",
                "changeme",
                filler,
            ]
        )

    def prose(self) -> str:
        words = [self.word(self.randint(1, 4)) for _ in range(self.randint(0, 6))]
        if self.random() < 0.15:
            words.insert(0, self.choice(_SECRET_KEY_NAMES))
        return f" {' '.join(words)} "

    def word(self, num_syllables: int) -> str:
        onsets = [
            *"bcdfghklmnprstvwz",
            "ch",
            "nd",
            "nt",
            "pf",
            "sch",
            "sh",
            "st",
            "th",
            "thr",
            "tz",
            "ngst",
            "ndth",
        ]
        return "".join(
            self.choice(onsets) + self.choice([*"aeiouy", "ai", "ea", "ou"])
            for _ in range(num_syllables)
        )

    def chars(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))
