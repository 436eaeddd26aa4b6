"""Synthetic labelled secret scan findings. Values derive from row IDs and are not real secrets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    elt,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    sha2,
    translate,
    unhex,
    when,
    xxhash64,
)

_WORDS = (
    "access account build client config content default event file handler image index manager "
    "message model number order page request service session store summer update user value window"
).split()

# Variable names and prose keywords that precede a value, grouped by whether they suggest a secret.
_NAMES = {
    "secret": "token TOKEN api_key API_KEY apiKey secret client_secret password DB_PASSWORD passwd "
    "pwd auth access_token aws_secret_access_key private_key credentials key Bearer",
    "harmless": "commit sha256 md5 checksum hash integrity etag id request_id uuid version "
    "revision digest public_key fingerprint",
    "neutral": "name value the and see title url file class type data author from de und",
}
_ASSIGNMENTS = [' = "', '="', "=", ": ", '": "', " = '", " = ", " ", " ", " is "]
_ENDINGS = ["", "\n", " and so on", ",\n  next", ". The", ";", "  # example"]
_PATHS = {
    "ordinary": [
        "",
        "",
        "web",
        "src/app.py",
        "README.md",
        "config/settings.yml",
        "yarn.lock",
    ],
    "test": ["tests/test_login.py", "examples/demo.js", "spec/fixtures/users.json"],
    "private": [".env", "deploy/secrets.yml", ".aws/credentials"],
}

# SQL expressions by value type, using random text (hex, base64, letters, digits) and words (a, b, c).
_VALUES = {
    "issued": [
        "'AKIA' || upper(left(letters, 16))",
        "'AIza' || left(letters, 35)",
        "elt(n % 4 + 1, 'ghp_', 'npm_', 'hf_', 'glpat-') || left(letters, 20 + n % 20)",
        "elt(n % 3 + 1, 'sk_live_', 'sk_test_', 'sk-') || left(letters, 24 + n % 25)",
        "concat_ws('-', 'xoxb', left(digits, 12), right(digits, 12), left(letters, 24))",
        "concat_ws('.', 'eyJ' || left(letters, 33), 'eyJ' || letters, right(letters, 43))",
        "concat_ws('\n', '-----BEGIN PRIVATE KEY-----', repeat(base64, 1 + n % 20), "
        "'-----END PRIVATE KEY-----')",
    ],
    "random": [
        "left(hex, 16 + n % 7 * 8)",
        "upper(left(hex, 16 + n % 7 * 8))",
        "left(letters, 16 + n % 48)",
        "right(base64, 20 + n % 12 * 4)",
        "regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})(.*)', '$1-$2-$3-$4-$5')",
    ],
    "password": [
        "initcap(a) || left(digits, 1 + n % 4) || substr('!#$%*?', 1 + n % 8, 1)",
        "translate(a || initcap(b), 'aeos', '@30$')",
        "a || left(digits, 1 + n % 4)",
        "left(letters, 4 + n % 5) || substr('!#$%*?', 1 + n % 9, 1) || right(letters, 4)",
    ],
    "ordinary": [
        "concat_ws(substr('_-./', 1 + n % 4, 1), a, b, c)",
        "a || initcap(b) || initcap(c)",
        "upper(concat_ws('_', a, b, c))",
        "elt(n % 4 + 1, a, initcap(a), a || b, a || '.')",
        "elt(n % 3 + 1, 'your_' || a || '_here', 'YOUR-' || upper(a) || '-KEY', 'changeme')",
        "elt(n % 4 + 1, '$' || upper(a), '{{' || a || '}}', '<' || a || '>', '[' || a || ']')",
        "elt(n % 3 + 1, '', 'sk-', 'ghp_') || repeat(substr('xX*0', 1 + n % 4, 1), 8 + n % 31)",
        "'AKIA' || upper(left(letters, 9)) || 'EXAMPLE'",
        "concat_ws('.', a || n % 10, b, 'com')",
        "concat_ws('/', a || '.org', b, left(digits, 4), c || '.html')",
        "concat_ws('.', n % 256, n % 251, n % 241, n % 239)",
    ],
    "number": [
        "left(digits, 6 + n % 14)",
        "regexp_replace(left(digits, 16), '(....)(?=.)', '$1-')",
    ],
}

_IS_SECRET_SQL = """CASE sort
    WHEN 'issued' THEN true
    WHEN 'random' THEN setting IN ('secret', 'url') OR setting = 'neutral' AND place = 'private'
    WHEN 'password'
        THEN setting IN ('secret', 'url') AND place != 'test' AND after NOT LIKE '%example'
    ELSE false
END"""


def generate_labelled_findings(
    spark: SparkSession, num_rows: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``path``, ``before``, ``candidate``, ``after`` and ``is_secret``."""

    def random_int(salt: str, upper_bound: int) -> Column:
        return pmod(xxhash64("id", lit(f"{salt} {seed}")), lit(upper_bound)).cast("int")

    def pick(salt: str, options: Sequence[str | Column]) -> Column:
        return elt(random_int(salt, len(options)) + 1, *map(lit, options))

    def pick_by_key(key_col: str, options_by_key: dict[str, Sequence]) -> Column:
        cases = (
            when(col(key_col) == key, pick(key, options))
            for key, options in options_by_key.items()
        )
        return coalesce(*cases)

    digest = sha2(concat_ws(" ", "id", lit(seed)), 512)
    encoded = regexp_replace(base64(unhex(digest)), r"\s", "")
    base_df = spark.range(num_rows).withColumns(
        {
            "n": random_int("n", 1 << 30),
            "hex": digest,
            "base64": encoded,
            "letters": translate(encoded, "+/=", ""),
            "digits": translate(digest, "abcdef", ""),
            **{word_col: pick(word_col, _WORDS) for word_col in "abc"},
            "sort": pick(
                "sort", [*_VALUES, "random", "random", "ordinary", "ordinary"]
            ),
            "setting": pick("setting", [*_NAMES, *_NAMES, "secret", "url"]),
            "place": pick("place", [*_PATHS, *["ordinary"] * 4]),
            "assignment": pick("assignment", _ASSIGNMENTS),
        }
    )
    name = pick_by_key(
        "setting", {context: names.split() for context, names in _NAMES.items()}
    )
    before = concat("c", pick("gap", " \n"), name, "assignment")
    after = concat(regexp_extract("assignment", "[\"']$", 0), pick("ending", _ENDINGS))
    value_exprs = {
        value_type: list(map(expr, sql_exprs))
        for value_type, sql_exprs in _VALUES.items()
    }
    in_url = col("setting") == "url"
    return base_df.select(
        pick_by_key("place", _PATHS).alias("path"),
        when(in_url, expr("'postgres://' || c || ':'"))
        .otherwise(before)
        .alias("before"),
        pick_by_key("sort", value_exprs).alias("candidate"),
        when(in_url, expr("'@' || b || '/db'")).otherwise(after).alias("after"),
        expr(_IS_SECRET_SQL).alias("is_secret"),
    )
