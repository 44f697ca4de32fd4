"""Byte-level byte-pair encoding (BPE) and decoding.

1. Count the distinct words in the corpus, pre-aggregating in each task before the shuffle.
2. Apply the BPE merges once to the most frequent words (``merge_replay``) and broadcast the result as a
   bounded-size lookup table, the *lexicon*.
3. For each batch of documents, look up its distinct words in the lexicon and apply the merges to any misses.

Document text is never shuffled, and the lexicon size affects only performance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from ebbmark.llm.batches import (
    broadcast,
    sizes_to_offsets,
    map_arrow_partitions,
    apply_arrow_udf,
)
from ebbmark.llm.frames import materialize, sanitize_text
from ebbmark.llm.merge_replay import Vocabulary, encode_words
from ebbmark.llm.text import iter_chunks
from ebbmark.llm.word_split import SPLIT_PATTERN, make_splitter
from ebbmark.session import spread

# Exclude longer words from the lexicon so that capping its word count also caps its size in bytes.
_LEXICON_WORD_BYTES = 32


def read_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a local rank file. Tasks receive the data they need, so executors don't need the file."""
    with open(path, encoding="ascii") as rank_file:
        return Vocabulary.from_lines(rank_file)


def word_counts(docs: DataFrame, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Return each distinct ``word`` (binary) in the corpus with its ``count``."""
    split_words = make_splitter(pattern)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            words = pa.chunked_array(
                [split_words(chunk)[0] for chunk in iter_chunks(batch["text"])],
                pa.binary(),
            )
            yield words.value_counts().flatten()

    counts_df = map_arrow_partitions(
        docs.select(sanitize_text().alias("text")),
        count_words,
        "word binary, count long",
    )
    return counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    max_lexicon_words: int = 500_000,
) -> DataFrame:
    """Add a ``token_ids`` column by encoding each match of ``pattern`` in ``text``, without special tokens.

    Rows are encoded independently and without truncation, so duplicates are preserved and empty input gives empty
    output. Null or empty text yields an empty list. Rank ties are broken by merging the leftmost pair first. Other
    columns pass through, but an existing ``token_ids`` column is replaced.
    """
    split_words = make_splitter(pattern)
    tokenizer_bc = broadcast(
        (vocabulary, _build_lexicon(docs, vocabulary, pattern, max_lexicon_words))
    )

    def encode_texts(texts: pa.Array) -> pa.Array:
        words, counts = zip(*map(split_words, iter_chunks(texts)))
        dict_encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        ids = _encode_with_lexicon(dict_encoded.dictionary, *tokenizer_bc.value).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(sizes_to_offsets(np.concatenate(counts))), ids.values
        )

    return docs.withColumn(
        "token_ids", apply_arrow_udf(encode_texts, "array<int>", sanitize_text())
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The output is binary because a truncated list may end mid-character. An empty list decodes to empty bytes. A null
    list, or one with a null or unknown id, decodes to null. Other columns pass through, but an existing ``decoded``
    column is replaced.
    """
    tokens = vocabulary.tokens

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        valid = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
        offsets = sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        pieces = pa.ListArray.from_arrays(
            offsets, tokens.take(pc.if_else(valid, ids, None)), mask=id_lists.is_null()
        )
        return pc.binary_join(pieces, b"")

    return df.withColumn(
        "decoded", apply_arrow_udf(decode_lists, "binary", "token_ids")
    )


def _build_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str, max_words: int
) -> pa.Table:
    """Build a ``word`` to ``ids`` lookup table of at most ``max_words`` words from the top log2 frequency buckets."""
    words_df = word_counts(docs, pattern).where(
        f"count > 1 AND length(word) <= {_LEXICON_WORD_BYTES}"
    )
    words_df = materialize(
        words_df.select("word", floor(log2("count")).alias("magnitude"))
    )
    magnitudes, total_words = [], 0
    for magnitude, bucket_size in sorted(
        words_df.groupBy("magnitude").count().collect(), reverse=True
    ):
        if (total_words := total_words + bucket_size) <= max_words:
            magnitudes.append(magnitude)
    frequent_df = spread(words_df.where(col("magnitude").isin(magnitudes)), "word")
    ids = apply_arrow_udf(
        lambda batch: encode_words(batch, vocabulary), "array<int>", "word"
    )
    return frequent_df.select("word", ids.alias("ids")).toArrow().combine_chunks()


def _encode_with_lexicon(
    words: pa.Array, vocabulary: Vocabulary, lexicon: pa.Table
) -> pa.ListArray:
    """Encode distinct words by lexicon lookup, falling back to BPE merges for missing words."""
    lexicon_indices = pc.index_in(words, lexicon["word"])
    is_missing = lexicon_indices.is_null().to_numpy(zero_copy_only=False)
    computed_ids = encode_words(words.filter(is_missing), vocabulary)
    cached_ids = (
        lexicon["ids"]
        .take(lexicon_indices.drop_null())
        .combine_chunks()
        .cast(computed_ids.type)
    )
    order = (
        np.where(
            is_missing, len(cached_ids) + np.cumsum(is_missing), np.cumsum(~is_missing)
        )
        - 1
    )
    return pa.concat_arrays([cached_ids, computed_ids]).take(order)
