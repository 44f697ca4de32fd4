"""Synthetic labelled findings to bootstrap the secret classifier until a team has reviewed findings of its own.

Every value is derived from a hash of its row id, so none is a real credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, pmod, struct, xxhash64

# Context preceding a value: a secret's name, a non-sensitive name, or prose.
_SECRET_NAMES = (
    "password=",
    'password = "',
    "DB_PASSWORD: ",
    "passwd=",
    "export API_KEY=",
    '"api_key": "',
    "client_secret: ",
    'token = "',
    "?access_token=",
    "Authorization: Bearer ",
    "SECRET_KEY = '",
    "the password is ",
    "auth-token: ",
)
_URL_USERS = ("postgres://app:", "see mongodb://root:", "url = https://deploy:")
_HARMLESS_NAMES = (
    "commit ",
    "sha256: ",
    "checksum=",
    'etag: "',
    '"integrity": "',
    "request_id=",
    "uuid: ",
    "md5 = ",
    "revision: ",
    "data:image/png;base64,",
    "public_key = ",
    "the token list has checksum ",
    "password reset, ticket id: ",
)
_OTHER_NAMES = (
    "name = ",
    "Note: ",
    'class="',
    "href=",
    "title: ",
    "result = ",
    '"type": "',
    "see also: ",
)
_PROSE = (
    "",
    "and then we saw ",
    "as noted in the ",
    "with the number ",
    "enter a password and ",
    "for example ",
)
_TRAILING_CONTEXTS = (
    "",
    '"\n',
    " and so on",
    "\nhost = localhost",
    " was found there.",
    ", which is used by the token service",
)
_PATHS = (
    "",
    "web",
    "news",
    "src/main.py",
    ".env",
    "deploy/config.yaml",
    "docs/guide.md",
    "tests/api.py",
    "yarn.lock",
)

# Value templates: SQL over the pseudorandom columns hex, base64, alnum, digits, letters, size, word and other_word.
_HEX = (
    "left(hex, size)",
    "left(hex, 16 + size % 9)",
    "left(hex, 32)",
    "left(hex, 40)",
    "left(hex, 64)",
)
_UUID = ("regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')",)
_RANDOM = ("left(alnum, 12 + size)", "left(base64, 20 + size)")
_PASSWORDS = (
    "left(alnum, 8 + size % 8)",
    "concat(left(alnum, 5), '!', substr(alnum, 9, 3 + size % 9))",
    "concat(initcap(left(letters, 5 + size % 5)), left(digits, 2 + size % 3))",
    "concat(left(letters, 6 + size % 5), left(digits, 2), '#')",
)
_PROVIDER_TOKENS = (
    "concat('AKIA', upper(left(alnum, 16)))",
    "concat('ASIA', upper(left(letters, 16)))",
    "concat('ghp_', left(alnum, 36))",
    "concat('sk_live_', left(alnum, 24))",
    "concat('xoxb-', left(digits, 12), '-', left(alnum, 24))",
    "concat('AIza', left(alnum, 35))",
    "concat('eyJ', left(alnum, 30), '.eyJ', substr(alnum, 20, 50), '.', right(alnum, 43))",
    "concat('-----BEGIN PRIVATE KEY-----\\n', repeat(left(base64, 64) || '\\n', size), '-----END PRIVATE KEY-----')",
)
_PLACEHOLDERS = (
    "concat('your_', word, '_here')",
    "upper(concat('your_', word, '_', other_word))",
    "concat('$', upper(word), '_', upper(other_word))",
    "concat(word, '.', other_word)",
    "concat('get', initcap(word), initcap(other_word))",
    "concat('changeme', left(digits, size % 3))",
    "repeat('x', size)",
    "repeat('*', size)",
    "repeat('0', size)",
    "concat('ghp_', repeat('x', 36))",
    "concat('sk-your-', word, '-key-here')",
    "concat(word, other_word)",
)
_WORDS_AND_NUMBERS = (
    "left(letters, size)",
    "initcap(left(letters, size))",
    "upper(left(letters, 16 + size % 16))",
    "concat(left(letters, 3 + size % 9), initcap(right(letters, 13)))",
    "concat_ws('/', '', word, left(letters, 6), left(digits, 4), other_word)",
    "concat_ws('-', left(letters, 7), word, right(letters, 5), left(digits, 4))",
    "concat(initcap(word), initcap(other_word), 'V', left(digits, 1), initcap(left(letters, 6)))",
    "concat(left(letters, 6), '.', left(digits, 2), '@', word, '.example.com')",
    "left(digits, 13 + size % 7)",
    "concat_ws('-', left(digits, 4), substr(digits, 5, 4), substr(digits, 9, 4), substr(digits, 13, 4))",
    "concat('2024-0', 1 + size % 9, '-1', size % 10, 'T10:15:00Z')",
)
_NAME_WORDS = (
    "token",
    "secret",
    "config",
    "password",
    "service",
    "client",
    "settings",
    "value",
    "session",
    "account",
)

# Each case is (is_secret label, preceding contexts, value templates).
_CASES = (
    (True, _SECRET_NAMES, _HEX + _UUID + _RANDOM + _PASSWORDS),
    (True, _SECRET_NAMES + _URL_USERS, _HEX + _PASSWORDS),
    (True, _SECRET_NAMES + _OTHER_NAMES, _PROVIDER_TOKENS),
    (True, _PROSE + _HARMLESS_NAMES[:6], _PROVIDER_TOKENS),
    (False, _SECRET_NAMES + _URL_USERS, _PLACEHOLDERS),
    (False, _HARMLESS_NAMES, _HEX + _UUID + _RANDOM),
    (False, _PROSE + _OTHER_NAMES, _HEX + _UUID + _RANDOM + _PASSWORDS + _PLACEHOLDERS),
    (False, _PROSE, _WORDS_AND_NUMBERS),
    (False, _OTHER_NAMES + _HARMLESS_NAMES, _WORDS_AND_NUMBERS),
)


def example_findings(spark: SparkSession, row_ids: range = range(4500)) -> DataFrame:
    """Generate one finding per row id, with ``path``, ``before``, ``value``, ``after`` and ``is_secret`` columns."""
    # Use a single partition so that training produces the same forest on any cluster.
    base_df = spark.range(row_ids.start, row_ids.stop, row_ids.step, 1).selectExpr(
        "id",
        "sha2(string(id), 512) AS hex",
        "regexp_replace(base64(unhex(hex)), '[^A-Za-z0-9+/]', '') AS base64",
        "regexp_replace(base64, '[+/]', '') AS alnum",
        "regexp_replace(hex, '[a-f]', '') AS digits",
        "lower(regexp_replace(alnum, '[0-9]', '')) AS letters",
        "int(8 + pmod(xxhash64(id, 'size'), 33)) AS size",
    )
    all_templates = sorted(
        {template for _, _, templates in _CASES for template in templates}
    )
    cases = [
        struct(
            lit(is_secret).alias("is_secret"),
            _choose_by_hash("before", contexts).alias("before"),
            _choose_by_hash(
                "shape", [all_templates.index(template) for template in templates]
            ).alias("shape"),
        )
        for is_secret, contexts, templates in _CASES
    ]
    word_columns = {
        name: _choose_by_hash(name, _NAME_WORDS) for name in ("word", "other_word")
    }
    return base_df.withColumns(
        {**word_columns, "chosen": array(*cases)[col("id") % len(cases)]}
    ).select(
        _choose_by_hash("path", _PATHS).alias("path"),
        "chosen.before",
        expr(f"elt(chosen.shape + 1, {', '.join(all_templates)})").alias("value"),
        _choose_by_hash("after", _TRAILING_CONTEXTS).alias("after"),
        "chosen.is_secret",
    )


def _choose_by_hash(salt: str, choices: tuple | list) -> Column:
    return lit(list(choices))[pmod(xxhash64("id", lit(salt)), lit(len(choices)))]
