"""Bitmaps that track which observations of each response are already in the raw log.

Responses are compared with the log using one row per response, which avoids shuffling individual observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr


def build_logged_bitmaps(raw: DataFrame) -> DataFrame:
    """Return the ``raw_rows`` count and ``places`` bitmap for each response.

    The bitmap is an array of 64-bit words with one bit set for each logged ``array_index``.
    """
    bitmap_words = raw.groupBy(
        "response_id", expr("int(array_index DIV 64) AS word")
    ).agg(
        expr("bit_or(shiftleft(1L, array_index % 64)) AS bits"),
        count("*").alias("raw_rows"),
    )
    responses = bitmap_words.groupBy("response_id").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.max("word").alias("last_word"),
        expr(
            "map_from_entries(collect_list(IF(word IS NULL, NULL, struct(word, bits)))) AS words"
        ),
    )
    return responses.selectExpr(
        "response_id",
        "raw_rows",
        "transform(sequence(0, last_word), n -> words[n]) AS places",
    )


def drop_logged_observations(responses: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove already logged observations from validated ``responses``, using :func:`build_logged_bitmaps` output."""
    logged_bit = (
        "bit_get(get(places, int(item.array_index DIV 64)), item.array_index % 64)"
    )
    unlogged = expr(
        f"IF(places IS NULL, observations, filter(observations, item -> NOT {logged_bit} <=> 1))"
    )
    joined = responses.join(
        bitmaps.select("response_id", "places"), "response_id", "left"
    )
    return joined.withColumn("observations", unlogged).drop("places")
