"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Inference covers the full text of
each document, in fixed-length windows batched across documents, and needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    col,
    greatest,
    inline,
    length,
    lit,
    struct,
    substring,
)

from shelfline.llm.arrays import iter_slices
from shelfline.llm.byte_cnn import ByteNetwork, to_windows
from shelfline.llm.frames import checkpoint_to_storage, hash_uniform, sanitized_text
from shelfline.operators.skew import broadcast_if_small, join_skewed

UNDETERMINED = "und"
_LETTER_PATTERN = regex.compile(r"\p{L}")
_WINDOWS_PER_BATCH = 8_192


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier and its labels. Both are empty if there was no training data."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return each text's language and its mean window probability, weighted by letter bytes."""
        votes = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network:
            for text_indices, windows in _iter_window_batches(
                text.as_py() for text in texts
            ):
                weighted = (
                    self.network.probabilities(windows)
                    * _count_letter_bytes(windows)[:, None]
                )
                np.add.at(votes[:, 1:], text_indices, weighted)
        labels = (UNDETERMINED, *self.languages)
        scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-9)
        return [labels[index] for index in votes.argmax(axis=1)], scores


def fit_language_model(
    labelled: DataFrame,
    sample_size: int = 6_000,
    excerpt_length: int = 1_000,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from at most ``sample_size`` documents, sampled by hash.

    The sample is stratified equally by language, and each document contributes ``excerpt_length``
    characters from a pseudo-random offset. Rows with no label or no letters are dropped, and
    duplicates count once. The model does not depend on row order or partitioning.
    """
    valid_docs = labelled.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    )
    valid_docs = valid_docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN.pattern)
    )
    lang_counts = checkpoint_to_storage(
        valid_docs.groupBy("lang").agg(approx_count_distinct("text").alias("texts"))
    )
    samples_per_lang = sample_size / max(1, lang_counts.count())
    max_start = greatest(length("text") - excerpt_length + 1, lit(1))
    start = (hash_uniform(seed + 1, "text") * max_start).cast("int") + 1
    excerpts = (
        join_skewed(valid_docs, broadcast_if_small(lang_counts), ["lang"])
        .withColumn("turn", hash_uniform(seed, "text") * col("texts"))
        .filter(col("turn") < samples_per_lang)
        .select("turn", "lang", substring("text", start, excerpt_length).alias("text"))
        .distinct()
    )
    sample = excerpts.orderBy(excerpts.columns).limit(sample_size).collect()
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    if not (batches := list(_iter_window_batches(row.text for row in sample))):
        return LanguageModel()
    text_indices, windows = map(np.concatenate, zip(*batches, strict=True))
    has_letters = _count_letter_bytes(windows) > 0
    seen_labels, classes = np.unique(
        labels[text_indices[has_letters]], return_inverse=True
    )
    network = ByteNetwork.train(windows[has_letters], classes, seed=seed)
    return LanguageModel(tuple(languages[seen_labels].tolist()), network)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, predicted from the full ``text`` only.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties go to the language that sorts first by name.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = model.predict(texts)
        columns = [pa.array(languages, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    # Inlining keeps a downstream filter on these columns from running inference a second time.
    prediction = inline(array(predict(sanitized_text())))
    return documents.drop("lang_pred", "score").select("*", prediction)


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language scores at least ``min_score``.

    If the model has no languages, only null texts and texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(sanitized_text().rlike(_LETTER_PATTERN.pattern))
    scored = with_language(
        documents.select(struct("*").alias("document"), "text"), model
    )
    is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return scored.filter(is_identified).select("document.*")


def _iter_window_batches(
    texts: Iterable[str],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (source text indices, windows), skipping texts without letters."""
    text_indices, buffer = [], []
    for text_index, text in enumerate(texts):
        if not _LETTER_PATTERN.search(text):
            continue
        windows = to_windows(text.lower().encode())
        for part in iter_slices(len(windows), _WINDOWS_PER_BATCH):
            buffer.append(windows[part])
            text_indices += [text_index] * len(buffer[-1])
            if len(text_indices) >= _WINDOWS_PER_BATCH:
                yield np.array(text_indices), np.concatenate(buffer)
                text_indices, buffer = [], []
    if buffer:
        yield np.array(text_indices), np.concatenate(buffer)


def _count_letter_bytes(windows: np.ndarray) -> np.ndarray:
    """Count the bytes in each lower-case window that may be part of a letter (a-z or non-ASCII)."""
    return ((windows >= ord("a")) & (windows <= ord("z")) | (windows >= 0x80)).sum(
        axis=1
    )
