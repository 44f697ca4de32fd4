"""What may be a secret, and the features by which a forest tells secrets from look-alikes. All in SQL functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat_ws,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    split,
    struct,
)

# How the publicly documented credentials of common services begin.
_ISSUER_PREFIX = (
    r"(?:(?:AKIA|ASIA)[A-Z0-9]{16}\b|gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|ya29\.|npm_|hf_"
    r"|pypi-|SG\.|eyJ[\w-]+\.eyJ|-----BEGIN)"
)

# Words that name a secret, words that name harmless random-looking values, and words that mark an illustration.
_SECRET_WORDS = r"pass(?:word|wd|phrase)?|pwd|secret|token|bearer|credentials?|(?:api|access|private|auth|signing|secret)[ _-]?key"
_HARMLESS_WORDS = r"sha\d*|md5|hash|digest|checksum|commit|revision|etag|uuid|guid|id|version|integrity|base64|public[ _-]?key"
_PLACEHOLDER_WORDS = r"example|sample|dummy|fake|placeholder|replace"

_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,6}-----(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,40}-----"
_URL_PASSWORD = r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s:/@]{3,}+(?=@)"
_LONG_TOKEN = r"(?=[\w+/-]{16})(?<![_+-])(?=\w[a-z_+-]*+[A-Z0-9/])[\w+/-]++(?:\.[\w-]{16,}+){0,2}={0,2}"

# What leads up to a value: any blanks after "=" or ":", or after words such as "password is" and "Bearer".
_ASSIGNMENT = r"""(?<=[=:])[\h>]*+["']?"""
_STATEMENT = (
    rf"""(?=\h|(?i:is)\h)(?<=\H\h)(?<=(?i:{_SECRET_WORDS})["']?\h)\h*+(?i:is)\h++["']?"""
    r"""|(?<=(?i:bearer)\h)\h*+"""
)

_CHAR = r"""[^\s"'`,;<>()\[\]{}]"""
_PLAIN_WORD = rf"(?:\p{{L}}[\p{{Ll}}-]*+|\p{{Lu}}++)[.!?:]*+(?!{_CHAR})"
_PROVIDER_TOKEN = rf"(?<![\w+-])(?={_ISSUER_PREFIX})(?>{_LONG_TOKEN})"

# Under 8 characters, only a mix of letters and digits stands out from ports and from code such as "None" or "self.x".
_VALUE_START = rf"(?!//|=)(?={_CHAR}{{7}}\.*+{_CHAR}|(?!\d++/){_CHAR}{{0,5}}(?:[A-Za-z]\d|\d[A-Za-z]))"

# A value ends before closing full stops, or where a secret inside it begins, as in "env: DB_PASSWORD=...".
_INNER_SECRET = rf"(?<=[=:])(?<=(?i:{_SECRET_WORDS})[=:]){_VALUE_START}|(?={_URL_PASSWORD}|{_PROVIDER_TOKEN})"
_VALUE_END = rf"(?:(?<!\.)(?=\.*+(?!{_CHAR}))|{_INNER_SECRET})"
_PREFIXED_VALUE = (
    rf"(?:{_ASSIGNMENT}|(?:{_STATEMENT})(?!{_PLAIN_WORD})){_VALUE_START}"
    rf"(?:{_PRIVATE_KEY}|{_PROVIDER_TOKEN}(?!\.\w)|{_CHAR}+?{_VALUE_END})"
)

# Generous on purpose: it is the forest's job to turn down hashes, ids, placeholders and long words.
CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9])(?:{_PRIVATE_KEY}|{_URL_PASSWORD}|{_PREFIXED_VALUE}|{_LONG_TOKEN})"

# A pattern cannot look back over any number of blanks, so a match may begin with this, which is not part of its value.
LEAD = r"""^[\h>]*+(?:(?i:is)\h++)?["']?"""

# So many characters on either side of a candidate count as its neighbourhood.
CONTEXT_CHARS = 48

# Words of which placeholders and identifiers are made.
_DICTIONARY = """
    abstract access account action address admin and api application array auth base bean buffer builder cache change
    class client cloud code com config connection content context controller create credential data database default
    demo dev document dummy empty enter env environ error event example factory fake false field file for form from
    get goes handler here host http index information input insert instance interface internal item key list load
    local login main manager message method missing model module name network new node none not null number object
    optional output page pass password path placeholder private process production project property provider public
    read redacted replace request required reset resource response result sample secret secure server service session
    set settings source src state static store stream string system test the this time todo token true type undefined
    unknown update user util value variable version view with word write xxx your
"""

_TEST_PATH = r"(?:^|[^a-z])(?:tests?|spec|fixtures?|mocks?|examples?|samples?|docs?|readme|lock|vendor)(?:[^a-z]|$)"
_CONFIG_PATH = r"\.env|config|settings|secrets?|credentials|deploy|\.(?:ya?ml|ini|toml|properties|tfvars|pem)$"


def extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """A struct of numbers that describe a candidate, the characters around it and the path of its document."""
    before, near, path = (
        lower(before),
        lower(concat_ws(" ", before, after)),
        lower(coalesce(path, lit(""))),
    )
    words = "|".join(sorted(_DICTIONARY.split(), key=len, reverse=True))
    length = greatest(F.length(value), lit(1))

    def share(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    features = {
        "length": length,
        "transitions": regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"))
        / length,
        "digits": share("[0-9]+"),
        "capitals": share("[A-Z]+"),
        "symbols": share("[^A-Za-z0-9]+"),
        "variety": size(array_distinct(split(value, ""))) / least(length, lit(64)),
        "dictionary_coverage": share(f"(?i){words}"),
        "issuer_prefix": value.rlike(f"^{_ISSUER_PREFIX}"),
        "named_secret": before.rlike(
            rf"(?:(?:{_SECRET_WORDS})[\"'\h]*(?:[=:]|\bis\b)\W*|bearer\h+|://[^\s:/@]+:)$"
        ),
        "named_harmless": before.rlike(rf"(?<![a-z])(?:{_HARMLESS_WORDS})\W*$"),
        "assigned": before.rlike(r"[=:]\W*$"),
        "secret_word_near": near.rlike(_SECRET_WORDS),
        "illustration_near": near.rlike(_PLACEHOLDER_WORDS),
        "test_path": path.rlike(_TEST_PATH),
        "config_path": path.rlike(_CONFIG_PATH),
    }
    return struct(
        *(feature.cast("double").alias(name) for name, feature in features.items())
    )
