"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib
import re

import pytest
from pyspark.sql.functions import avg, col, lit

from sondeline.llm import queries
from sondeline.llm.secret_features import features
from sondeline.llm.secret_scan import (
    MASK,
    list_candidates,
    scan_secrets,
    train_secret_forest,
)
from sondeline.llm.starter.findings import generate_labelled_findings
from sondeline.llm.vocabulary import common_words
from tests.builders import values
from tests.llm.corpus import with_conflicting_columns

HEX_SECRET = hashlib.sha1(b"made up").hexdigest()
ALPHANUMERIC_SECRET = "q7Zr0LxV2mKd9TbW4hYc8NfG1sPj5UeA3oRi"
KEY_BLOCK = "-----BEGIN {0} KEY-----\n{1}\n{1}\n-----END {0} KEY-----".format(
    "RSA PRIVATE", ALPHANUMERIC_SECRET
)

# Each case is a (prefix, secret, suffix) tuple.
LEAKS = [
    ('so é🌊 token = "', HEX_SECRET, '" and on'),
    ('TOKEN = "', HEX_SECRET.upper(), '"!! ON!!'),
    ("export STRIPE_SECRET=", ALPHANUMERIC_SECRET, "\n"),
    ('{"apiKey": "', ALPHANUMERIC_SECRET, '"}'),
    ("Authorization: Bearer ", ALPHANUMERIC_SECRET, ""),
    ("we pushed ", f"ghp_{ALPHANUMERIC_SECRET}", ". Oops"),
    ("id ", f"AKIA{ALPHANUMERIC_SECRET[:16].upper()}", " in prose"),
    ("mysql://admin:", "Tr0ub4dor!3", "@db.internal/app"),
    ("password: ", "Winter2031!", "\nuser: kim"),
    ("file:\n", KEY_BLOCK, "\n"),
]
FALSE_POSITIVES = [
    f"fixed in commit {HEX_SECRET}.",
    f'sha256 = "{HEX_SECRET}{HEX_SECRET[:24]}"',
    'api_key = "your_api_key_here"',
    'token = "xxxxxxxxxxxxxxxxxxxxxxxx"',
    "password = getPasswordFromStore",
    "secret: ${DATABASE_SECRET}",
    "see AbstractSingletonProxyFactoryBean in src/main/java/org/Factory.java",
    "order 4888576137197586 went to kim.22@mail0.example.com",
]


@pytest.fixture(scope="module")
def forest(spark):
    return train_secret_forest(generate_labelled_findings(spark), common_words())


def _make_source_files(spark, texts, path="notes.txt"):
    rows = [(doc_id, text, path) for doc_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_secrets_are_located_and_masked(spark, forest):
    result_df = scan_secrets(_make_source_files(spark, map("".join, LEAKS)), forest)
    assert values(
        result_df, "secrets.start", "secrets.end", "redacted", by="doc_id"
    ) == [
        ([len(prefix)], [len(prefix + secret)], prefix + MASK + suffix)
        for prefix, secret, suffix in LEAKS
    ]


def test_false_positives_are_candidates_but_not_masked(spark, forest):
    result_df = scan_secrets(_make_source_files(spark, FALSE_POSITIVES), forest)
    assert values(result_df, "n_candidates > 0", "redacted", by="doc_id") == [
        (True, text) for text in FALSE_POSITIVES
    ]


def test_ambiguous_candidate_is_classified_by_file_path(spark, forest):
    texts = ['password = "Summer2031!"']
    files_df = _make_source_files(spark, texts, "config/app.yml").union(
        _make_source_files(spark, texts, "tests/test_users.py")
    )
    assert values(scan_secrets(files_df, forest), "size(secrets)", by="source") == [
        1,
        0,
    ]


def test_classifier_accuracy_on_held_out_findings(spark, forest):
    findings_df = generate_labelled_findings(spark, 1500, seed=1)
    feature_exprs = features(*map(col, findings_df.columns[:4]), forest.dictionary)
    is_correct = (forest.probability(feature_exprs) >= 0.5) == col("is_secret")
    assert findings_df.agg(avg(is_correct.cast("int"))).first()[0] >= 0.97


def test_forest_trains_on_reviewed_candidates(spark):
    files_df = _make_source_files(
        spark,
        [
            f"commit {HEX_SECRET[n:]} then token = {HEX_SECRET[:-n]}"
            for n in range(1, 20)
        ],
    )
    reviewed_df = list_candidates(files_df).withColumn(
        "is_secret", col("before").contains("commit")
    )
    result_df = scan_secrets(
        files_df, train_secret_forest(reviewed_df, ["then"], trees=9, depth=4)
    )
    assert values(result_df, "secrets.start") == [[7]] * 19
    with pytest.raises(ValueError, match="no labelled findings"):
        train_secret_forest(reviewed_df.withColumn("is_secret", lit(None)), ["then"])


def test_scan_handles_edge_case_rows(spark, forest):
    line = f"key={ALPHANUMERIC_SECRET} commit {HEX_SECRET}\n"
    texts = [
        None,
        "",
        "a" * 500_000,
        "-" * 200_000 + "= " * 100_000,
        line * 3000,
        line,
        line,
    ]
    files_df = with_conflicting_columns(
        _make_source_files(spark, texts, path=None), "secrets", "redacted", "x", "path"
    )
    result_df = scan_secrets(files_df, forest)
    masked_texts = [text and text.replace(ALPHANUMERIC_SECRET, MASK) for text in texts]
    start_offsets = [
        [],
        [],
        [],
        [],
        list(range(4, 3000 * len(line), len(line))),
        [4],
        [4],
    ]
    expected = [
        (text, offsets, "theirs") for text, offsets in zip(masked_texts, start_offsets)
    ]
    assert (
        values(result_df, "redacted", "secrets.start", "path", by="doc_id") == expected
    )
    assert scan_secrets(files_df.limit(0), forest).collect() == []


def test_query_finds_assigned_tokens_without_python_udfs(spark, medium_dir, capsys):
    result_df = queries.leaked_secrets(spark, medium_dir)
    texts = values(
        queries.read_corpus_table(spark, medium_dir, "documents"), "text", by="doc_id"
    )
    token_matches = [re.finditer(r'(?i)token = "(\w{40})"', text) for text in texts]
    expected = [
        ",".join(f"{m.start(1)}:{m.end(1)}" for m in matches)
        for matches in token_matches
    ]
    assert values(result_df, "secrets", by="doc_id") == expected and any(expected)
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|UDF|RDD|Join", capsys.readouterr().out)
