"""Extract the main text of web pages using shallow text features (based on Kohlschuetter et al., WSDM 2010).

Each page is parsed into a flat list of blocks (``html_blocks``). A decision tree classifies each block by its word
count and link density, those of its two neighbours, and features of the surrounding markup. The tree is trained on a
small set of labelled pages and evaluated as a SQL expression, so extraction needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    explode_outer,
    expr,
    split,
)

from ebbmark.llm.batches import apply_arrow_udf
from ebbmark.llm.frames import pack_columns, materialize, unpack_columns, sanitize_text
from ebbmark.llm.html_blocks import BLOCK_SCHEMA, text_blocks
from ebbmark.llm.trees import Forest, fit_forest

# Pairs each block's text with its features. Neighbour features default to 0 at the start and end of the page.
_BLOCK_FEATURES_SQL = """
    transform(blocks, (block, i) -> struct(block.text, struct(
        block.words, block.link_density,
        coalesce(get(blocks, i - 1).words, 0) AS previous_words,
        coalesce(get(blocks, i - 1).link_density, 0) AS previous_link_density,
        coalesce(get(blocks, i + 1).words, 0) AS next_words,
        coalesce(get(blocks, i + 1).link_density, 0) AS next_link_density,
        block.heading, block.paragraph, block.furniture, block.zone, block.sibling_share, block.under_title
    ) AS features))
"""


def labelled_blocks(examples: DataFrame) -> DataFrame:
    """Return ``features`` and ``label`` for each block of ``html``. The label is true if it is a line of ``text``."""
    blocks = (
        _with_blocks(examples)
        .select("row", explode_outer("blocks").alias("block"))
        .where("block IS NOT NULL")
    )
    is_content = array_contains(split("row.text", "\n"), col("block.text"))
    return blocks.select("block.features", is_content.alias("label"))


def fit_block_tree(examples: DataFrame, depth: int = 8) -> Forest:
    """Fit a single decision tree on pages with ``html`` and their main ``text``, such as ``example_pages``."""
    return fit_forest(
        materialize(labelled_blocks(examples)), trees=1, depth=depth, min_leaf=5
    )


def extract_main_text(pages: DataFrame, tree: Forest) -> DataFrame:
    """Add a ``text`` column with the blocks of ``html`` that ``tree`` classifies as content, one per line.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and boilerplate-only
    pages yield an empty string. There is no limit on page length or nesting depth, and a block with a probability of
    exactly 0.5 is kept. Rows are processed independently, so duplicates are preserved and empty input gives empty
    output. Other columns pass through, but an existing ``text`` column is overwritten.
    """
    content = F.filter(
        "blocks", lambda block: tree.probability(block["features"]) >= 0.5
    )
    return unpack_columns(
        _with_blocks(pages).withColumn("text", array_join(content["text"], "\n")),
        "text",
    )


def _with_blocks(pages: DataFrame) -> DataFrame:
    blocks = apply_arrow_udf(
        lambda batch: map(text_blocks, batch.to_pylist()),
        f"array<{BLOCK_SCHEMA}>",
        sanitize_text("html"),
    )
    return pack_columns(pages, blocks.alias("blocks")).withColumn(
        "blocks", expr(_BLOCK_FEATURES_SQL)
    )
