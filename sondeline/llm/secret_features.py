"""Regex patterns that match candidate secrets, and column expressions for their features."""

import json
import zlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    crc32,
    from_json,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    when,
)

CONTEXT_CHARACTERS = 48

# Key prefixes of well-known issuers, taken from their public documentation.
_ISSUER_PREFIX = (
    r"A[KS]IA[A-Z0-9]{16}|AIza|eyJ|gh[opsur]_|github_pat_|glpat-|hf_|npm_|pypi-"
    r"|[rs]k_(?:live|test)_|SG\.|sk-|xox[abprs]-|-----BEGIN"
)
_PEM_MARKER_SUFFIX = r"[A-Z ]{1,20}PRIVATE KEY[A-Z ]{0,6}-----"
_CANDIDATE_FORMATS = (
    # A private key block.
    rf"-----BEGIN{_PEM_MARKER_SUFFIX}(?:[^-]*+-(?!-)){{0,8}}[^-]*+-----END{_PEM_MARKER_SUFFIX}",
    # The password in a URL.
    r"""(?<=:)(?<=://[^\s:/]{0,40}:)[^\s:/@"']{4,}+(?=@)""",
    # An assigned value, quoted or unquoted.
    r"""(?<=["'])(?<=[:=>] {0,3}.)(?!\w{2,12}://)[^\s"']{6,}+(?=["'])""",
    r"""(?<=[:=] {0,3})(?![/\[])[^\s"'=:,;&?()<>]{6,}+(?:={1,2}+(?!\w)|(?![=:]))""",
    # A long token that is not a plain word.
    rf"(?=[\w+/.-]{{16}})(?:(?={_ISSUER_PREFIX})|(?!(?:[A-Z]?[a-z]++|[A-Z]++)\.*+(?![\w+/-])))"
    r"\w[\w+/.-]{14,}[\w+/-]={0,2}",
)
CANDIDATE_PATTERN = rf"(?<!\w)(?=\S)(?:{'|'.join(_CANDIDATE_FORMATS)})"

_SECRET_WORD = r"secret|token|passw|pwd|pass\b|credential|auth(?!or\b)|bearer|(?<!public.|cache.|sort.)key"
_HARMLESS_WORD = (
    r"commit|sha\d|md5|hash|checksum|digest|integrity|etag|uuid|(?:\b|_)id\b|version|revision"
    r"|base64|public|fingerprint"
)
_PLACEHOLDER_WORD = (
    r"example|sample|dummy|placeholder|your|change.?me|redacted|x{4}|\*{4}"
)

_CHARACTER_CLASSES = ("[0-9]", "[a-z]", "[A-Z]", "[^0-9a-zA-Z]")
_TRANSITIONS = (
    "[a-z][A-Z]",
    "[A-Z][a-z]",
    "[a-zA-Z][0-9]",
    "[0-9][a-zA-Z]",
    r"(.)(?=\1)",
)
_CANDIDATE_FEATURE_PATTERNS = (
    f"^(?:{_ISSUER_PREFIX})",
    "^[0-9a-fA-F-]+$",
    "[!#$%&*?@^]",
    "[./]",
    rf"(?i){_PLACEHOLDER_WORD}|^[$%{{<\[]",
)
_BEFORE_FEATURE_PATTERNS = (
    rf"(?i)(?:{_SECRET_WORD})[\w-]{{0,12}}(?: is| basic|: basic)?\W{{1,6}}\z",
    rf"(?i)(?:{_HARMLESS_WORD})[\w-]{{0,12}}(?: is)?\W{{1,6}}\z",
    rf"(?i){_SECRET_WORD}",
    r"""[:=>] *["']?\z""",
    r"://[^\s:/]*:\z",
)
_AFTER_FEATURE_PATTERNS = ("^@", rf"(?i)^.{{0,12}}(?:{_PLACEHOLDER_WORD})(?!\.\w)")
_PATH_FEATURE_PATTERNS = (
    r"(?i)(?:\b|_)(?:tests?|spec|fixtures?|examples?|mocks?)(?:\b|_)",
    r"(?i)\.env|secret|credential|\.netrc|\.npmrc",
    r"(?i)lock(?:\.json)?$|\.sum$|\.min\.js$|\.svg$",
)


def features(
    path: Column,
    before: Column,
    candidate: Column,
    after: Column,
    dictionary: Sequence[str],
) -> Column:
    """Build a candidate's feature vector as an array of doubles. All arguments must be non-null."""
    length = greatest(F.length(candidate), lit(1))

    def add_known_word_length(acc: Column, word: Column) -> Column:
        return acc + when(
            _is_in_dictionary(lower(word), dictionary), F.length(word)
        ).otherwise(0)

    words = regexp_extract_all(candidate, lit("[A-Z]?[a-z]{2,}|[A-Z]{3,}"), 0)
    regex_features = [
        (candidate, _CANDIDATE_FEATURE_PATTERNS),
        (before, _BEFORE_FEATURE_PATTERNS),
        (after, _AFTER_FEATURE_PATTERNS),
        (path, _PATH_FEATURE_PATTERNS),
    ]
    feature_cols = [
        length,
        size(array_distinct(split(candidate, ""))),
        aggregate(words, lit(0), add_known_word_length) / length,
        *(
            regexp_count(candidate, lit(p)) / length
            for p in (*_CHARACTER_CLASSES, *_TRANSITIONS)
        ),
        *(
            text.rlike(pattern)
            for text, patterns in regex_features
            for pattern in patterns
        ),
    ]
    return array(*(col.cast("double") for col in feature_cols))


def _is_in_dictionary(word: Column, dictionary: Sequence[str]) -> Column:
    """Look up a word in a hash table stored as one query plan literal instead of one per word."""
    buckets = [[] for _ in range(len(dictionary) // 4 + 1)]
    for entry in dictionary:
        buckets[zlib.crc32(entry.encode()) % len(buckets)].append(entry)
    hash_table = from_json(lit(json.dumps(buckets)), "array<array<string>>")
    return array_contains(
        hash_table[(crc32(word.cast("binary")) % len(buckets)).cast("int")], word
    )
