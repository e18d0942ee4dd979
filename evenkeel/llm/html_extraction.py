"""Extract the main text of web pages as the maximum-scoring subsequence of words and tags.

Based on Pasternack and Roth, "Extracting article text from the web with maximum subsequence
segmentation" (2009). A word's score is positive: the probability that a word in that context is
content. A tag's score is negative: the log probability that such a tag occurs within the content.
Both are estimated from labelled pages, and a single scan finds the highest-scoring region.

Pages with explicit article markup provide their own labels. Their tags and links are also counted
under the unmarked zone, so the weights apply to pages without such markup. Counts for other text are
not transferred, because the element that contains the prose is site-specific. Pages with
ground-truth main text can also be used for training.
"""

import itertools
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.documents import bounded_sample, null_to_empty, apply_text_udf
from evenkeel.llm.html_tokens import (
    FURNITURE,
    INSET,
    MARKED,
    OUTSIDE,
    UNMARKED,
    Token,
    tokenize,
)
from evenkeel.llm.segments import find_best_segment

# Prior content probabilities (word, tag) for each zone, weighted as _PRIOR_PSEUDOCOUNT observations.
_PRIOR = {
    MARKED: (0.95, 0.95),
    INSET: (0.0001, 0.8),
    UNMARKED: (0.7, 0.3),
    OUTSIDE: (0.001, 0.05),
    FURNITURE: (0.001, 0.05),
}
_PRIOR_PSEUDOCOUNT = 5
_LEAST_FOR_WORD = 0.0001
_LEAST_FOR_TAG = 0.02
_MOST = 0.999
MAX_WEIGHTS = 10_000


@dataclass(frozen=True)
class ContentWeights:
    """Token statistics that map (zone, element name, is_text) to (content count, total count)."""

    sightings: dict[tuple[str, str, bool], tuple[int, int]] = field(
        default_factory=dict
    )

    def score(self, token: Token) -> float:
        is_text = token.text is not None
        content_count, total_count = self.sightings.get(
            (token.zone, token.name, is_text), (0, 0)
        )
        prior = _PRIOR[token.zone][0 if is_text else 1]
        probability = min(
            (content_count + _PRIOR_PSEUDOCOUNT * prior)
            / (total_count + _PRIOR_PSEUDOCOUNT),
            _MOST,
        )
        return (
            token.words * max(probability, _LEAST_FOR_WORD)
            if is_text
            else math.log(max(probability, _LEAST_FOR_TAG))
        )

    def extract(self, page: bytes) -> str:
        """Return the text of the blocks in the highest-scoring region, excluding embedded boilerplate."""
        blocks = _split_into_blocks(
            tokenize(page.decode("utf-8-sig", errors="replace"))
        )
        token_to_block = [index for index, block in enumerate(blocks) for _ in block]
        start, stop, _ = find_best_segment(
            map(self.score, itertools.chain.from_iterable(blocks))
        )
        region = (
            blocks[token_to_block[start] : token_to_block[stop - 1] + 1] if stop else []
        )
        texts = (
            _block_text(
                [token for token in block if token.zone not in (FURNITURE, INSET)]
            )
            for block in region
        )
        return "\n".join(filter(None, texts))


def fit_content_weights(
    pages: DataFrame, known_text: str | None = None, max_pages: int = 5_000
) -> ContentWeights:
    """Fit weights on up to ``max_pages`` pages, keeping the ``MAX_WEIGHTS`` most frequent token types.

    ``known_text`` names a column of ground-truth main text, with one block per line. Pages without
    ground truth are labelled from their article markup, or skipped if they have none.
    """
    ground_truth = F.col(known_text) if known_text else F.lit(None).cast("string")
    token_counts = (
        bounded_sample(pages, "page_id", max_pages)
        .select(
            F.make_valid_utf8(null_to_empty("html")).alias("html"),
            F.make_valid_utf8(ground_truth).alias("known"),
        )
        .mapInArrow(
            _count_token_occurrences,
            "zone string, name string, is_text boolean, is_content boolean, seen long",
        )
        .groupBy("zone", "name", "is_text")
        .agg(
            F.sum(F.col("is_content").cast("long") * F.col("seen")).alias("content"),
            F.sum("seen").alias("seen"),
        )
    )
    most_frequent = (
        token_counts.orderBy(F.desc("seen"), "zone", "name", "is_text")
        .limit(MAX_WEIGHTS)
        .collect()
    )
    return ContentWeights(
        {
            (row.zone, row.name, row.is_text): (row.content, row.seen)
            for row in most_frequent
        }
    )


def extract_main_text(html: Column | str, weights: ContentWeights) -> Column:
    """Extract a page's main text, one line per block, with whitespace collapsed and HTML entities decoded."""
    return apply_text_udf(weights.extract, html, "string")


def extract_pages(pages: DataFrame, weights: ContentWeights) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its length ``n_chars`` for each row, without a shuffle.

    Null, empty and boilerplate-only pages produce empty text, and malformed HTML is parsed on a
    best-effort basis. Null IDs and URLs pass through, and duplicate rows are preserved. Other
    columns are ignored, and empty input produces an empty result.
    """
    texts = pages.select(
        "page_id", "url", extract_main_text("html", weights).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _split_into_blocks(tokens: Sequence[Token]) -> list[list[Token]]:
    """Split tokens into consecutive blocks, placing each block-ending tag in its own block."""
    blocks: list[list[Token]] = []
    for ends_block, run in itertools.groupby(tokens, lambda token: token.ends_block):
        blocks += [[token] for token in run] if ends_block else [list(run)]
    return blocks


def _block_text(block: Sequence[Token]) -> str:
    return " ".join("".join(token.text for token in block if token.text).split())


def _label_tokens(page: str, ground_truth: str | None) -> Iterator[tuple[Token, bool]]:
    """Yield (token, label) pairs: whether a text token is content, or whether a tag is inside the content region."""
    tokens = tokenize(page)
    if ground_truth is None:
        is_content = [token.words > 0 and token.zone == MARKED for token in tokens]
    else:
        content_lines = set(ground_truth.split("\n"))
        labelled_blocks = [
            (block, _block_text(block) in content_lines)
            for block in _split_into_blocks(tokens)
        ]
        is_content = [
            token.words > 0 and is_content_block
            for block, is_content_block in labelled_blocks
            for token in block
        ]
    if any(is_content):
        region = range(
            is_content.index(True), len(is_content) - is_content[::-1].index(True)
        )
        for index, token in enumerate(tokens):
            if token.text is None or token.words:
                yield token, is_content[index] if token.words else index in region


def _count_token_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for page, ground_truth in zip(batch["html"], batch["known"], strict=True):
            for token, is_content in _label_tokens(page.as_py(), ground_truth.as_py()):
                applies_to_unmarked = token.zone in (MARKED, OUTSIDE) and (
                    token.text is None or token.name == "a"
                )
                zones = (token.zone, UNMARKED) if applies_to_unmarked else (token.zone,)
                counts.update(
                    (zone, token.name, token.text is not None, is_content)
                    for zone in zones
                )
    if counts:
        columns = [*map(pa.array, zip(*counts, strict=True)), pa.array(counts.values())]
        yield pa.record_batch(
            columns, names=["zone", "name", "is_text", "is_content", "seen"]
        )
