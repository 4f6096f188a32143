"""Extract the main text of web pages with a bidirectional LSTM that labels each page's blocks.

See Leonhardt, Anand and Khosla, "Boilerplate removal using a neural sequence labeling model", 2020.
No manual labels are needed. The model is trained on sampled pages whose markup identifies the article,
and on synthetic layouts built from their paragraphs; it then labels every block of every page.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendsort.llm.adam import Adam
from spendsort.llm.block_vectors import SITE_COLUMNS, N_FEATURES, Blocks
from spendsort.llm.html_blocks import BlockParser, Page
from spendsort.llm.layouts import ARTICLE_MARK, LayoutGenerator
from spendsort.llm.lstm import BiLstm
from spendsort.llm.ragged import Ragged, as_struct, map_texts, lengths_to_offsets
from spendsort.llm.selection import bounded_sample

MAX_PAGES = 200
N_LAYOUTS = 1_600

_STATE_WIDTH = 32
_N_STEPS = 500
_PAGES_PER_STEP = 16
_STEP_SIZE = 0.012
# Probability of masking a page's site-specific features (words and names), which don't generalize to other sites.
_FEATURE_DROPOUT_RATE = 0.5
# Limits memory use: each block needs a few kilobytes during labelling.
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class MainTextExtractor:
    """A trained model that classifies page blocks as main text or boilerplate."""

    network: BiLstm

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        html: str = "html",
        key: str = "page_id",
        max_pages: int = MAX_PAGES,
        n_layouts: int = N_LAYOUTS,
    ) -> "MainTextExtractor":
        """Train on up to ``max_pages`` sampled full pages and ``n_layouts`` synthetic layouts of their paragraphs.

        Training is deterministic for the same pages. If there are no pages, the layouts use placeholder text.
        """
        sample = bounded_sample(
            pages.select(F.col(key).alias("key"), F.col(html).alias("html")),
            "key",
            max_pages,
        )
        labelled_col = map_texts(
            _examples_from_markup,
            "html",
            "struct<examples: binary, article: string>",
            _CHUNK_BYTES,
        )
        labelled_pages = sorted(
            row.lesson for row in sample.select(labelled_col.alias("lesson")).collect()
        )
        articles = [page.article for page in labelled_pages]

        def generate_examples(seeds: pa.Array) -> pa.Array:
            return _generate_synthetic_examples(
                LayoutGenerator(articles), seeds.to_pylist()
            )

        synthetic = (
            pages.sparkSession.range(n_layouts)
            .select(F.arrow_udf(generate_examples, "binary")("id"))
            .toArrow()
        )
        return cls(
            _train(
                [page.examples for page in labelled_pages] + synthetic[0].to_pylist()
            )
        )

    def main_text(self, html: Column | str) -> Column:
        """Extract the article text from each full page, dropping menus, adverts, comments and other boilerplate.

        Character references are decoded, whitespace is collapsed, and blocks are joined with a single space.
        Malformed HTML is parsed leniently. Null or empty pages, and pages without an article, yield an empty
        string. Duplicate pages yield identical text. No other column is read, and empty input produces no rows.
        """
        return map_texts(self._main_texts, html, "string", _CHUNK_BYTES)

    def _main_texts(self, markup: Ragged) -> pa.Array:
        blocks = Blocks.of(parse_pages(markup))
        return blocks.joined(self.network.margins(blocks.vectors, blocks.offsets) > 0)


def parse_pages(markup: Ragged) -> list[Page]:
    return list(map(BlockParser().read, markup.strings()))


def _by_page(blocks: Blocks, labels: np.ndarray) -> pa.Array:
    """Serialize each page as a float16 matrix with one row per block: its feature vector, then its label."""
    rows = np.hstack([blocks.vectors, labels[:, None]], dtype=np.float16)
    return (
        Ragged(rows.ravel(), blocks.offsets * (N_FEATURES + 1))
        .as_binaries()
        .cast(pa.binary())
    )


def _examples_from_markup(markup: Ragged) -> pa.Array:
    blocks = Blocks.of(parse_pages(markup))
    labels = blocks.marked_labels()
    return as_struct(
        examples=_by_page(blocks, labels), article=blocks.joined(labels == 1)
    )


def _generate_synthetic_examples(
    generator: LayoutGenerator, seeds: list[int]
) -> pa.Array:
    parser, labels = BlockParser(), []
    pages = [parser.read(generator.page(seed)) for seed in seeds]
    for page in pages:
        labels += [text.startswith(ARTICLE_MARK) for text in page.texts]
        page.texts = [text.removeprefix(ARTICLE_MARK) for text in page.texts]
    return _by_page(Blocks.of(pages), np.array(labels))


def _train(examples: list[bytes]) -> BiLstm:
    pages = [
        np.frombuffer(page, np.float16).reshape(-1, N_FEATURES + 1) for page in examples
    ]
    rng = np.random.default_rng(0)
    network = BiLstm.untrained(N_FEATURES, _STATE_WIDTH, rng)
    optimizer = Adam(network.parameters)

    for step in range(_N_STEPS):
        batch = [
            pages[index] for index in rng.integers(len(pages), size=_PAGES_PER_STEP)
        ]
        rows, lengths = np.concatenate(batch, dtype=np.float32), [
            len(page) for page in batch
        ]
        rows[
            np.repeat(rng.random(len(batch)) < _FEATURE_DROPOUT_RATE, lengths),
            SITE_COLUMNS,
        ] = 0
        gradients = network.gradients(
            rows[:, :-1], lengths_to_offsets(lengths), rows[:, -1]
        )
        # Average the gradients over blocks so that one very long page cannot outweigh many steps.
        optimizer.step(
            [g / max(len(rows), 1) for g in gradients],
            _STEP_SIZE * min(1, 2 * (1 - step / _N_STEPS)),
        )
    return network
