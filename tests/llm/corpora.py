"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.llm.arrays import Ragged
from tests.helpers import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\v\f ",
    "x",
    "two words",
    " padded  with   spaces ",
    "ends with a space ",
    "12 345 !!! ...",
    "nul \x00 inside\x00",
    "no   break   and　 wide \u0085  spaces",
    "word▁ marks▁▁ ▁here",
    "Émoji 😀 and 漢字 かな, é ǅ İ",
    "<s> special </s> <|endoftext|> strings <unk>",
    "it's they'll 'd\r\nline\n\n \nlast",
]

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "id check row count pieces _piece notes anchor first node root key digest host measures toxic"
    " draw score lang_pred n_words n_bytes n_tokens n_removed N_HIT kept spans start dotted.name"
).split()


def generate_text(
    rng: Random, n_words: int, syllables: str = "ka lo mi ne su ta ri vo"
) -> str:
    """Generate punctuated text from random pseudo-words."""

    def generate_word() -> str:
        return "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))

    return " ".join(
        generate_word() + rng.choice([""] * 10 + [",", "."]) for _ in range(n_words)
    )


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with newly generated ones."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def make_edge_case_rows(
    long_text_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Build (doc_id, text) rows with edge-case texts, a very long text, duplicates, and null or reused IDs."""
    rng = Random(7)
    duplicate_text = generate_text(rng, 70)
    shared_passage = generate_text(rng, 60)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, generate_text(rng, long_text_words)),
        (100, duplicate_text),
        (100, duplicate_text),
        (101, generate_text(rng, 50)),
        (101, f"{generate_text(rng, 50)} {shared_passage}"),
        (None, f"{shared_passage}\n{generate_text(rng, 40)}"),
        (None, generate_text(rng, 45)),
        (None, None),
        (2**62, "z" * 5000),
        (102, "la " * 400),
    ]


def make_ragged_array(texts: list[str | bytes]) -> Ragged:
    return Ragged.from_binary(pa.array(texts, pa.binary()))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to Parquet and return the directory. Unspecified tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
