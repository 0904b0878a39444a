"""Count SentencePiece BPE tokens without materializing them.

A word's characters form a linked list, with adjacent pairs in a min-heap keyed by rank. The
lowest-ranked pair is merged until none remain; the count is the initial symbols minus the merges.
"""

import heapq
import itertools
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shelfline.llm.frames import sanitized_text
from shelfline.operators.components import merge_labels

_SPACE_MARKER = "▁"
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 40
_CHUNK_SIZE = 1 << 20
# Whitespace, compatibility forms and rare characters that unsupported models count differently.
_PROBE_TEXT = "  Tokenisers   disagree: ﬁne Ａ① é\tunbelievably\n\U0001f9ec 2024  "


def with_token_counts(documents: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of SentencePiece tokens in the full ``text``.

    BOS and EOS tokens are not counted, and strings such as ``<s>`` are treated as plain text. Null
    or empty text has 0 tokens. Each row is counted independently, with no deduplication or shuffle.
    """
    merge_table = MergeTable.read(model_path)

    @arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(merge_table)
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return documents.withColumn("n_tokens", count_tokens(sanitized_text()))


@dataclass(frozen=True)
class MergeTable:
    """Merge ranks by piece (space markers decoded) and a word pattern that never splits a piece."""

    ranks: dict[str, int]
    word_pattern: re.Pattern

    @classmethod
    def read(cls, path: str) -> "MergeTable":
        """Load a BPE model with byte fallback and no normalization; raise ValueError for others."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): model.get_score(
                piece_id
            )
            for piece_id in range(len(model))
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        rank_by_score = {
            score: rank for rank, score in enumerate(sorted({*scores.values()})[::-1])
        }
        run_pattern = "|".join(
            f"[{re.escape(group)}]+" for group in _group_mergeable_characters(scores)
        )
        table = cls(
            {piece: rank_by_score[score] for piece, score in scores.items()},
            re.compile(f" *(?:{run_pattern})| +|.", re.DOTALL),
        )
        spans_words = any(" " in piece.lstrip(" ") for piece in scores)
        if spans_words or TokenCounter(table).count(_PROBE_TEXT) != len(
            model.encode(_PROBE_TEXT)
        ):
            raise ValueError(
                f"{path} is no BPE model with byte fallback and without normalisation"
            )
        return table


class TokenCounter(dict):
    """Token counter with a bounded cache of per-word counts."""

    def __init__(self, merge_table: MergeTable):
        self.ranks = merge_table.ranks
        self.find_words = merge_table.word_pattern.findall

    def count(self, text: str) -> int:
        prefixed = text and " " + text.replace(_SPACE_MARKER, " ")
        return sum(
            sum(map(self.__getitem__, self.find_words(chunk)))
            for chunk in _iter_chunks(prefixed)
        )

    def __missing__(self, word: str) -> int:
        if len(word) == 1:
            num_tokens = 1 if word in self.ranks else len(word.encode())
        else:
            num_tokens = len(word) - count_merges(word, self.ranks)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                self.clear()
            self[word] = num_tokens
        return num_tokens


def count_merges(word: str, ranks: dict[str, int]) -> int:
    """Count the BPE merges in ``word``, applied lowest rank first, then leftmost.

    Symbols are identified by their start offset. Each heap entry holds the starts of two symbols
    and the end of the second, and is skipped as stale if either symbol has since changed.
    """
    size, get_rank = len(word), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, pos, pos + 1, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(word[pos : pos + 2])) is not None
    ]
    heapq.heapify(heap)
    num_merges = 0
    while heap:
        _, left, right, end = heapq.heappop(heap)
        if next_start[left] != right or next_start[right] != end:
            continue
        num_merges += 1
        next_start[left], next_start[right], prev_start[end] = end, -1, left
        before, after = prev_start[left], next_start[end]
        if before >= 0 and (rank := get_rank(word[before:end])) is not None:
            heapq.heappush(heap, (rank, before, left, end))
        if end < size and (rank := get_rank(word[left:after])) is not None:
            heapq.heappush(heap, (rank, left, end, after))
    return num_merges


def _group_mergeable_characters(pieces: Iterable[str]) -> list[str]:
    """Partition mergeable characters into groups that no piece spans, largest group first.

    This separates letters from punctuation, which yields fewer and shorter distinct words.
    """
    merged_pieces = [piece.replace(" ", "") for piece in pieces if len(piece) > 1]
    code_points = np.array(sorted({*map(ord, "".join(merged_pieces))}))
    edges = [
        pair for piece in merged_pieces for pair in itertools.pairwise(map(ord, piece))
    ]
    labels = merge_labels(
        np.arange(len(code_points)), *code_points.searchsorted(edges).T
    )
    groups = (
        "".join(map(chr, code_points[labels == label])) for label in np.unique(labels)
    )
    return sorted(groups, key=len, reverse=True)


def _iter_chunks(text: str) -> Iterator[str]:
    """Yield chunks of ``text`` split at word boundaries, to limit memory use on long inputs."""
    start = 0
    while len(text) - start > _CHUNK_SIZE:
        if not (word_end := re.compile("[^ ](?= )").search(text, start + _CHUNK_SIZE)):
            break
        yield text[start : word_end.end()]
        start = word_end.end()
    yield text[start:]
