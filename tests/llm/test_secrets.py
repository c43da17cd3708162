"""Tests for the trigram queries used by the indexed secret scan.

All credentials in this module are fake.
"""

import random
import re

import pytest
from martwright.llm.trigram_queries import (
    MATCH_ALL,
    all_of,
    any_of,
    build_trigram_query,
)
from tests.llm.samples import corpus

ACCESS = "AKIA" + "TEST" * 4
HEX = "0123456789abcdef"
FRAGMENTS = [
    *"password Passwd SECRET token api_key ApiKey = : ' \" 😀 İ é AKIA TESTTEST 01234567".split(),
    *[
        "\n",
        " = ",
        "made/up+value",
        HEX[:15],
        ACCESS[:17],
        "ghp_" + "t" * 36,
        "xoxb-made-up-token",
    ],
    *[
        "ftp://user:made-up@host",
        "Authorization: Bearer " + "t" * 20,
        "eyJmadeupxx.eyJmadeupxx.",
    ],
    *["-----BEGIN TEST PRIVATE KEY-----", "-----END TEST PRIVATE KEY-----"],
]


@pytest.mark.parametrize(
    "pattern, query",
    [
        ("AKIA[A-Z]+", all_of(["aki", "kia"])),
        ("(abc|de+fgh)x*", any_of(["abc", "fgh"])),
        ("ab[cd]e?", any_of(["abc", "abd"])),
        (r"(?:\d+xyz)+", "xyz"),
        ("abc|de", MATCH_ALL),
        ("(abc)*", MATCH_ALL),
        ("ab[^c]", MATCH_ALL),
        ("[0-9a-f]{16,}", MATCH_ALL),
        (r"\p{Lu}abc", MATCH_ALL),
        ("[a[b]]cde", MATCH_ALL),
    ],
)
def test_extracts_required_trigrams_from_pattern(pattern, query):
    assert build_trigram_query(pattern) == query
