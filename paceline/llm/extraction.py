"""Extract the main text of web pages with a conditional random field that labels leaf blocks as content or boilerplate."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from paceline.llm.batches import decode_texts, per_text
from paceline.llm.crf import LinearChainCRF, fit_crf
from paceline.llm.html_blocks import extract_block_features, parse_text_blocks
from paceline.llm.rows import to_utf8_bytes, with_struct_fields

BLOCK_SEPARATOR = "\n\n"
MAX_TRAINING_PAGES = 2000

# Training takes one step per position in the longest chain, so longer pages are split into several chains.
_MAX_CHAIN_BLOCKS = 200

_EXAMPLE_TYPE = pa.list_(
    pa.struct(
        [
            ("features", pa.list_(pa.string())),
            ("joined", pa.bool_()),
            ("label", pa.int32()),
        ]
    )
)


def _labelled_blocks(html: str, text: str) -> list[tuple[list[str], bool, int]]:
    """Return ``(features, joined, label)`` per block, with label 1 for blocks that match the main ``text`` in order."""
    blocks, expected = (
        parse_text_blocks(html),
        [" ".join(part.split()) for part in text.split(BLOCK_SEPARATOR)][::-1],
    )
    block_texts = {block.text for block in blocks}
    expected, labels = [part for part in expected if part in block_texts], []
    for block in blocks:
        labels.append(int(bool(expected) and block.text == expected[-1]))
        if labels[-1]:
            expected.pop()
    return [
        (*item, label) for item, label in zip(extract_block_features(blocks), labels)
    ]


def train_extractor(
    labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> LinearChainCRF:
    """Train on ``(html, text)`` rows, where ``text`` is the known main text with blocks separated by a blank line.

    At most ``max_pages`` pages are sampled by hash, and each is used in full. Pages with a null html or text are
    ignored. A model trained on no pages extracts nothing. Use :mod:`paceline.llm.layouts` to generate synthetic pages
    if no labelled data is available.
    """

    @arrow_udf("array<struct<features: array<string>, joined: boolean, label: int>>")
    def build_examples(pages: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_labelled_blocks, decode_texts(pages), decode_texts(texts)),
            _EXAMPLE_TYPE,
        )

    blocks = build_examples.asNondeterministic()(
        to_utf8_bytes("html"), to_utf8_bytes("text")
    ).alias("blocks")
    pages = labelled_df.dropna(subset=["html", "text"]).select("html", "text")
    sampled_pages = (
        pages.orderBy(xxhash64("html", "text"))
        .limit(max_pages)
        .select(blocks)
        .toArrow()["blocks"]
        .to_pylist()
    )
    chunks = [
        page[start : start + _MAX_CHAIN_BLOCKS]
        for page in sampled_pages
        for start in range(0, len(page), _MAX_CHAIN_BLOCKS)
    ]
    chains = [
        [(block["features"], block["joined"]) for block in chunk] for chunk in chunks
    ]
    return fit_crf(chains, [[block["label"] for block in chunk] for chunk in chunks])


def extract_main_text(model: LinearChainCRF, html: str) -> str:
    blocks = parse_text_blocks(html)
    return BLOCK_SEPARATOR.join(
        block.text
        for block, label in zip(blocks, model.viterbi(extract_block_features(blocks)))
        if label
    )


def _main_texts(model: LinearChainCRF, pages: list[str]) -> list[tuple[str]]:
    return [(extract_main_text(model, html),) for html in pages]


def extract_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add a ``text`` column with the content blocks of the full ``html``, in page order and separated by a blank line.

    Null or empty html, or a page without content, gives an empty string. Malformed markup is parsed as a browser would
    parse it, and pages may have any length. When two labellings tie, the block is excluded. Duplicate rows and other
    columns are preserved, but an existing ``text`` column is overwritten. Empty input gives empty output.
    """
    return with_struct_fields(
        pages, per_text("html", partial(_main_texts, model), "text string")
    )
