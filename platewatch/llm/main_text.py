"""Main text extraction from web pages.

Each page is flattened into blocks, and a decision tree classifies each block using the word count
and link density of the block and its neighbours (Kohlschütter, Fankhauser and Nejdl, "Boilerplate
Detection Using Shallow Text Features", 2010). These features can't distinguish a long comment from
a paragraph, so the tree also uses markup hints that indicate article content or boilerplate.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.llm.arrays import Ragged
from platewatch.llm.decision_tree import Tree, fit_tree, predict
from platewatch.llm.frames import Columns, annotate
from platewatch.llm.html_blocks import BLOCKS_TYPE, flatten

_BLOCK_SEPARATOR = "\n\n"


def train_block_tree(
    labelled_pages: DataFrame,
    max_blocks: int = 200_000,
    max_depth: int = 8,
    min_leaf: int = 4,
) -> Tree:
    """Train a block classifier on `html` and its `main_text` (blocks separated by blank lines).

    Uses at most `max_blocks` blocks, sampled by hash. Pages with a null `main_text` are skipped.
    If there are no training blocks, the resulting tree keeps every block.
    """
    blocks = F.col("text")
    main_blocks = F.split("main_text", _BLOCK_SEPARATOR)

    def build_example(block: Column, index: Column) -> Column:
        features = (
            value.alias(name)
            for name, value in _block_features(blocks, block, index).items()
        )
        return F.struct(
            *features, F.array_contains(main_blocks, block["text"]).alias("label")
        )

    pages = labelled_pages.select("html", "main_text").dropna(subset="main_text")
    examples = (
        _with_blocks(pages.withColumn("page", F.xxhash64("html", "main_text")))
        .select("page", F.posexplode(F.transform(blocks, build_example)))
        .orderBy(F.xxhash64("page", "pos"))
        .limit(max_blocks)
        .select("col.*")
        .toArrow()
    )
    columns = {name: examples[name].to_numpy() for name in examples.column_names}
    labels = columns.pop("label")
    return fit_tree(columns, labels, max_depth, min_leaf)


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add a `text` column with the blocks of the full `html` classified as content, in page order.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Malformed markup is parsed on a best-effort basis. The text is empty
    if `html` is null or empty or has no main text. Preserves all rows and other columns, and does
    not shuffle.
    """
    blocks = F.col("text")
    main_blocks = F.filter(
        blocks,
        lambda block, index: predict(tree, _block_features(blocks, block, index)),
    )
    return _with_blocks(pages).withColumn(
        "text", F.concat_ws(_BLOCK_SEPARATOR, main_blocks["text"])
    )


def _with_blocks(pages: DataFrame) -> DataFrame:
    """Parse `html` into blocks, stored in `text` since the output overwrites that column anyway."""

    def flatten_pages(batches: Iterator[Ragged]) -> Iterator[Columns]:
        return (
            [[flatten(page.tobytes().decode()) for page in batch]] for batch in batches
        )

    return annotate(pages, f"text {BLOCKS_TYPE}", flatten_pages, text="html")


def _block_features(blocks: Column, block: Column, index: Column) -> dict[str, Column]:
    """Build a block's feature columns. Features of out-of-range neighbours default to zero."""
    blocks_by_prefix = {
        "": block,
        "previous_": F.get(blocks, index - 1),
        "next_": F.get(blocks, index + 1),
    }
    features = {
        prefix + name: F.coalesce(neighbour[name], F.lit(0))
        for prefix, neighbour in blocks_by_prefix.items()
        for name in ("words", "link_density")
    }
    markup_hints = ("heading", "article", "furniture", "from_article")
    return features | {name: block[name] for name in markup_hints}
