"""Licence detection with prioritised signature rules, using only Spark SQL functions and no shuffle.

1. Tokenise each text into runs of digits, letters and non-ASCII characters, lowercasing A to Z. This normalises
   "Apache-2.0", URLs and notices that span comment lines to plain words.
2. Prefilter the rules (``license_rules``) to those with a keyword in the text. Most texts contain no keywords.
3. Resolve overlapping word spans. Nested matches are dropped, so "Lesser General Public License" isn't also
   reported as the General Public License. For identical or partially overlapping spans, the earlier rule wins.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    concat,
    flatten,
    from_json,
    lit,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)

from ebbmark.llm.frames import pack_columns, unpack_columns, sanitize_text
from ebbmark.llm.license_rules import RULES, Rule

# Phrases that are always reported, even if they overlap a rule match.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE = "struct<priority: int, label: string, confidence: double, keywords: array<string>, pattern: string>"
_DETECTION = "struct<first_word: int, last_word: int, priority: int, label: string, confidence: double>"


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Scan ``docs`` for licences, adding ``n_words``, ``base_matches``, ``detections``, ``labels`` and ``score``.

    ``base_matches`` lists every occurrence of ``phrases``, and ``detections`` lists the matches of ``rules`` left
    after overlap suppression. Both are ordered by position and contain ``first_word`` and ``last_word`` (zero-based),
    ``priority``, ``label`` and ``confidence``. ``labels`` holds the sorted, distinct labels from both, and ``score``
    is their maximum confidence, or 0 if nothing matches.

    Null text is treated as empty, and texts are never truncated. Rows are processed independently, so duplicates are
    preserved and empty input gives empty output. Other columns pass through, but any with the same name as an output
    column is overwritten.
    """
    base_rules = [
        Rule(label, (max(phrase.split(), key=len),), phrase, 0.8)
        for phrase, label in phrases.items()
    ]
    keywords = split(
        lit(
            " ".join(
                sorted(
                    {word for rule in (*base_rules, *rules) for word in rule.keywords}
                )
            )
        ),
        " ",
    )
    lowercase_text = translate(sanitize_text(), _CAPITALS, _CAPITALS.lower())
    all_matches = concat("base_matches", "detections")
    scanned = (
        pack_columns(
            docs, regexp_extract_all(lowercase_text, lit(_WORD), 0).alias("words")
        )
        .withColumns(
            {
                "n_words": size("words").cast("long"),
                "gates": array_intersect("words", keywords),
            }
        )
        .withColumn("line", when(size("gates") > 0, array_join("words", " ")))
        .withColumns(
            {
                "base_matches": sort_array(_match_rules(base_rules)),
                "detections": _suppress_overlaps(_match_rules(rules)),
            }
        )
        .withColumn("labels", sort_array(array_distinct(all_matches["label"])))
        .withColumn("score", coalesce(array_max(all_matches["confidence"]), lit(0.0)))
    )
    return unpack_columns(
        scanned, "n_words", "base_matches", "detections", "labels", "score"
    )


def _match_rules(rules: Sequence[Rule]) -> Column:
    """Find all matches in the ``line`` column for rules that have a keyword in the ``gates`` column.

    The rules are passed as a single constant array, so the query plan does not grow with the number of rules.
    """
    rule_records = [
        {
            **rule._asdict(),
            "priority": priority,
            "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])",
        }
        for priority, rule in enumerate(rules)
    ]

    def has_match(rule: Column) -> Column:
        return when(
            arrays_overlap(rule["keywords"], "gates"), rlike("line", rule["pattern"])
        )

    def find_spans(rule: Column) -> Column:
        # Words never contain angle brackets, so they are safe to use as match delimiters.
        marked_words = split(regexp_replace("line", rule["pattern"], lit("<$0>")), " ")
        starts, ends = (_positions(marked_words, marker) for marker in "<>")
        rule_fields = [rule[name] for name in ("priority", "label", "confidence")]
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(start, end, *rule_fields).cast(_DETECTION),
        )

    matched_rules = F.filter(
        from_json(lit(json.dumps(rule_records)), f"array<{_RULE}>"), has_match
    )
    return when(
        size("gates") > 0, flatten(transform(matched_rules, find_spans))
    ).otherwise(_empty_matches())


def _positions(words: Column, marker: str) -> Column:
    return array_compact(
        transform(words, lambda word, position: when(word.contains(marker), position))
    )


def _empty_matches() -> Column:
    return array().cast(f"array<{_DETECTION}>")


def _suppress_overlaps(matches: Column) -> Column:
    """Remove overlaps in one left-to-right pass, longest first, comparing each match with the last one retained."""

    def add_sort_key(match: Column) -> Column:
        return struct(
            match["first_word"],
            (-match["last_word"]).alias("longest"),
            match.alias("match"),
        )

    def resolve_overlap(acc: Column, match: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        return (
            when(
                last.isNull() | (match["first_word"] > last["last_word"]),
                concat(acc, array(match)),
            )
            .when(
                (match["last_word"] <= last["last_word"])
                | (match["priority"] >= last["priority"]),
                acc,
            )
            .otherwise(concat(F.slice(acc, 1, size(acc) - 1), array(match)))
        )

    return aggregate(
        sort_array(transform(matches, add_sort_key))["match"],
        _empty_matches(),
        resolve_overlap,
    )
