"""Main text extraction for web pages: a conditional random field (CRF) labels each leaf block as content or not."""

from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whirlgauge.llm.batches import iter_text_chunks
from whirlgauge.llm.corpus import bounded_sample, clean_text_column
from whirlgauge.llm.crf import LinearChainCRF, fit_crf
from whirlgauge.llm.html_blocks import extract_text_blocks
from whirlgauge.session import checkpoint

MAX_TRAINING_PAGES = 1000
MAX_TRAINING_CHAINS = 1500
BLOCKS_PER_CHAIN = 64

# Initial weights and regularisation target. They encode common web conventions to cover layouts unseen in training.
DEFAULT_CRF = LinearChainCRF(
    {
        "bias": -1.5,
        "region:inside": 5,
        "region:outside": -5,
        "clutter": -14,
        "densest": 3,
        "named:content": 1,
    }
    | {"titled": 1.5, "before_title": -1.5, "tag:h1": 2, "links:2": -1, "links:3": -4},
    [[0.5, 0], [0, 0.5]],
)

# Data augmentation: each example is also used without its sectioning tags, and then without descriptive names too.
_MASKED_FEATURE_PREFIXES = (
    (),
    ("in:", "region:"),
    ("in:", "region:", "named:", "clutter"),
)
_LABELLED_SCHEMA = pa.schema(
    {"features": pa.list_(pa.list_(pa.string())), "labels": pa.list_(pa.bool_())}
)


def extract_main_text(pages: DataFrame, crf: LinearChainCRF) -> DataFrame:
    """Extract the blocks of each page that Viterbi decoding labels as main content.

    Returns `page_id`, `url`, `text` (the blocks joined by blank lines) and `n_chars`.

    Each row is processed in full and independently, even with a null or duplicate id or a null `url`. Null or empty
    `html`, or a page with no main content, gives an empty text. Malformed markup is parsed on a best-effort basis.
    """

    def extract_article(html: str) -> str:
        blocks = extract_text_blocks(html)
        labels = crf.decode([block.features for block in blocks])
        return "\n\n".join(
            block.text for block, is_main in zip(blocks, labels) if is_main
        )

    def extract_partition(batches):
        for chunk in iter_text_chunks(batches):
            yield chunk.set_column(
                2,
                "text",
                pa.array(map(extract_article, chunk["text"].to_pylist()), pa.string()),
            )

    html_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        clean_text_column("html").alias("text"),
    )
    return html_df.mapInArrow(extract_partition, html_df.schema).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def train_extractor(
    pages: DataFrame,
    truth: str | None = None,
    max_pages: int = MAX_TRAINING_PAGES,
    prior: LinearChainCRF = DEFAULT_CRF,
) -> LinearChainCRF:
    """Fit the CRF on up to `MAX_TRAINING_CHAINS` chains of `BLOCKS_PER_CHAIN` blocks, from up to `max_pages` pages.

    `truth` names a column with each page's ground-truth main text; blocks that match one of its lines are labelled as
    content. Without it, labels are derived from the pages that mark their main region with an `article` or `main`
    element. Returns `prior` if no page has labels.
    """

    def build_labelled_chains(html: str, ground_truth: str | None) -> list[dict]:
        blocks = extract_text_blocks(html)
        if ground_truth is not None:
            paragraphs = {" ".join(line.split()) for line in ground_truth.split("\n")}
            labels = [block.text in paragraphs for block in blocks]
        elif not any(
            labels := [_is_marked_as_main(block.features) for block in blocks]
        ):
            return []
        features = [sorted(block.features) for block in blocks]
        chains = zip(
            batched(features, BLOCKS_PER_CHAIN), batched(labels, BLOCKS_PER_CHAIN)
        )
        return [
            {"features": chain_features, "labels": chain_labels}
            for chain_features, chain_labels in chains
        ]

    def label_partition(batches):
        for chunk in iter_text_chunks(batches):
            page_chains = map(
                build_labelled_chains,
                chunk["text"].to_pylist(),
                chunk["truth"].to_pylist(),
            )
            yield pa.RecordBatch.from_pylist(
                [chain for chains in page_chains for chain in chains], _LABELLED_SCHEMA
            )

    truth_col = (F.col(truth) if truth else F.lit(None)).cast("string").alias("truth")
    html_df = pages.select(
        F.xxhash64("page_id", "url").alias("key"),
        clean_text_column("html").alias("text"),
        truth_col,
    )
    html_df = html_df.filter("truth IS NOT NULL") if truth else html_df
    sample = html_df.join(
        F.broadcast(bounded_sample(html_df.select("key"), F.col("key"), max_pages)),
        "key",
        "semi",
    )
    chains = checkpoint(
        sample.mapInArrow(
            label_partition, "features array<array<string>>, labels array<boolean>"
        )
    )
    examples = [
        (
            [
                [name for name in names if not name.startswith(masked_prefixes)]
                for names in features
            ],
            labels,
        )
        for features, labels in bounded_sample(
            chains, F.struct("features", "labels"), MAX_TRAINING_CHAINS
        ).collect()
        for masked_prefixes in _MASKED_FEATURE_PREFIXES
    ]
    return fit_crf(examples, prior)


def _is_marked_as_main(features: list[str]) -> bool:
    is_menu_item = "links:3" in features and (
        "tag:li" in features or "tag:div" in features
    )
    return (
        "region:inside" in features and "clutter" not in features and not is_menu_item
    )
