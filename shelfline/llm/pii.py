"""Detect and redact personally identifiable information (PII).

Regex patterns detect fixed-format PII. A semi-Markov CRF adds names, street addresses, dates of
birth, ID and account numbers, and any cards, phone numbers and emails that the patterns miss or
only partly match. The model is shipped with each task; documents are not shuffled or truncated.
"""

import functools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from shelfline.llm.frames import sanitized_text
from shelfline.llm.pii_examples import generate_synthetic_examples
from shelfline.llm.pii_patterns import Span, find_pattern_spans
from shelfline.llm.pii_segments import SegmentModel

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@functools.cache
def default_model() -> SegmentModel:
    """Train a model on the built-in examples. Training is deterministic and takes a few seconds."""
    return SegmentModel.train(generate_synthetic_examples())


def with_pii_spans(documents: DataFrame, model: SegmentModel) -> DataFrame:
    """Add the PII ``spans`` in ``text``, each with a ``kind`` and code point ``start`` and ``end``.

    Pattern spans come first, and each group is ordered by kind, then by start. Model spans never
    replace pattern spans and are dropped if fully covered by them. Spans of different kinds may
    overlap. Null or empty texts have no spans. Rows are processed independently, even duplicates.
    """

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(find_spans(texts, model), _SPANS_TYPE)

    return documents.withColumn("spans", detect_spans(sanitized_text()))


def redact_pii(documents: DataFrame, model: SegmentModel) -> DataFrame:
    """Replace each span from ``with_pii_spans`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans,
    including nulls, and all other columns are unchanged.
    """

    @arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, find_spans(texts, model), strict=True)
        masked = [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
        return pa.array(masked, pa.string())

    return documents.withColumn(
        "text", coalesce(redact_or_null(sanitized_text()), "text")
    )


def find_spans(texts: pa.Array, model: SegmentModel) -> list[list[Span]]:
    """Return the PII spans for each text in a batch."""
    spans_by_text = [find_pattern_spans(text.as_py()) for text in texts]
    model_spans = {}
    for text_index, span in model.find(text.as_py() for text in texts):
        model_spans.setdefault(text_index, []).append(span)
    for text_index, spans in model_spans.items():
        covered = {
            pos
            for span in spans_by_text[text_index]
            for pos in range(span.start, span.end)
        }
        spans_by_text[text_index] += sorted(
            s for s in spans if not covered.issuperset(range(s.start, s.end))
        )
    return spans_by_text


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
