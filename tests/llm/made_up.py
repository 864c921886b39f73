"""Synthetic text and DataFrame generators for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whirlgauge.session import create_small_df

SYLLABLES = "ka lo mi ne su ta vo ri pe du zé ßa".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "start end length count row node root score kept removed words line host seed term offset features".split()


def generate_words(seed, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def generate_text(seed, n: int) -> str:
    return " ".join(generate_words(seed, n))


def replace_every_nth_word(text: str, n: int, offset: int = 0) -> str:
    """Return `text` with every `n`-th word replaced, starting at index `offset`."""
    return " ".join(
        f"new{i}" if i % n == offset else word for i, word in enumerate(text.split())
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, a null id, a duplicate row and a duplicate id."""
    texts = [
        None,
        "",
        " \n\t",
        "\x00  é 𝄞\r\n",
        generate_text("long", 30_000),
        "x" * 3000,
    ]
    rows = [(first_id + i, text) for i, text in enumerate(texts)]
    duplicate = (first_id + 10, generate_text("twice", 70))
    return [
        *rows,
        (None, generate_text("no id", 70)),
        duplicate,
        duplicate,
        (first_id + 11, "a text"),
        (first_id + 11, "b other"),
    ]


def deduplicate_texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Return the expected result of `deduplicate_by_id` for (id, text) rows, as a mapping from id to text."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None)
    )


def make_documents_df(
    spark: SparkSession, rows: list[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Build a documents DataFrame from (id, text[, source]) rows, adding `CONFLICTING_COLUMNS` by default."""
    records = [
        (doc_id, text, None, (*source, None)[0], text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    docs = create_small_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        records,
    )
    return docs.repartition(3).withColumns(
        dict.fromkeys(
            CONFLICTING_COLUMNS if add_conflicting_columns else [], F.lit("other")
        )
    )
