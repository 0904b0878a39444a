"""Detect PII from token shape and context features with a semi-Markov CRF.

A segment is a candidate if it contains a trigger: a digit, an at sign, or a capitalised word
(except a lone one that starts a sentence or line without a cue). Cue words are used as features.
Text far from any trigger is always background, so only windows around triggers are tokenised and
decoded. If any training entity has no trigger, the model treats every token as a trigger.
"""

import itertools
import re
import warnings
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import regex

from shelfline.llm.arrays import iter_slices
from shelfline.llm.pii_patterns import Span, extract_digits, luhn_checksum
from shelfline.llm.semi_crf import FEATURE_BITS, Lattice, SemiMarkovCrf

MAX_TOKENS = 16
# Words that precede an entity or are part of one, in English, German, French and Spanish.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora sr sra",
    "naming": "name named dear signed heiße nom appelle nombre llamo",
    "calling": "phone tel telephone mobile fax call cell telefon téléphone teléfono",
    "birth": "born birth birthday dob geboren geburtsdatum née naissance nacido nacida nacimiento",
    "identity": "ssn passport security ausweis passeport dni pasaporte",
    "banking": "iban account konto compte cuenta",
    "street": "street st avenue ave road rd lane drive boulevard rue calle avenida weg platz",
    "month": (
        "january february march april may june july august september october november december"
    ),
    "sign": "@",
    "at": "at",
    "dot": "dot",
    "domain": "com org net edu gov io",
    "person": "contact ask asked meet met thank thanks regards sincerely author kontakt contacto",
    "speech": "said says wrote writes told sagte schrieb écrit dijo escribió",
}
_CUE_BY_WORD = {word: cue for cue, words in CUE_WORDS.items() for word in words.split()}
_NAME_CUES = "|".join(f"{CUE_WORDS['title']} {CUE_WORDS['naming']}".split())
# These common words are only weak name signals. Keep them separate to avoid diluting other cues.
_HINT_CUE_MASK = sum(1 << list(CUE_WORDS).index(cue) for cue in ("person", "speech"))
# A capital letter is a trigger mid-sentence, before another capitalised word, or after a cue. Cues
# are matched with a lookbehind so that they can be consecutive, as in "Dear Dr. Name".
_TRIGGER_PATTERNS = (
    regex.compile(r"\d+|@|[\[(]at[\])]"),
    regex.compile(r"\bat(?= \w{1,40} dot )"),
    regex.compile(
        r"\p{Lu}(?<![^\W_].)(?:(?<=[^\s.!?][^\S\n]*.)|(?=[^\W_]*[^\S\n]+\p{Lu})"
        rf"|(?<=\b(?i:{_NAME_CUES})[.:]?(?: is| ist| est| es)?\s*.))"
    ),
)
_TOKEN_PATTERN = re.compile(r"[^\W_]+|\S|\n")
# Match the rest of a token, plus enough tokens to cover the longest candidate and its features.
_CONTEXT_PATTERN = re.compile(
    rf"([^\W_]*)(?:[^\S\n]*(?:{_TOKEN_PATTERN.pattern})){{0,{MAX_TOKENS + 2}}}"
)
_CORE_TOKENS = 256
_CONTEXT_TOKENS = 2 * MAX_TOKENS
_TOKENS_PER_BATCH = 20_000
_EXAMPLES_PER_BATCH = 100
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _Token(NamedTuple):
    start: int
    end: int
    is_trigger: bool
    text: str


class _TokenWindow(NamedTuple):
    """Tokens from the text at index ``owner``. Tokens outside ``core`` only provide context."""

    owner: int
    tokens: list[_Token]
    core: range


@dataclass(frozen=True)
class SegmentModel:
    """A PII tagger whose CRF (``field``) uses label n for the entity type ``kinds[n - 1]``.

    A segment is scored only if a match of one of the ``triggers`` starts inside it.
    """

    kinds: tuple[str, ...]
    field: SemiMarkovCrf
    triggers: tuple = _TRIGGER_PATTERNS

    @classmethod
    def train(cls, examples: Sequence[tuple[str, Sequence[Span]]]) -> "SegmentModel":
        """Train on short, fully annotated texts.

        If any span has no trigger, the model scores every segment of every text, which is slower.
        Warns about spans that split a token or are longer than ``MAX_TOKENS``.
        """
        kinds = sorted({span.kind for _, spans in examples for span in spans})
        gold_labels = {
            (text_index, span.start, span.end): kinds.index(span.kind) + 1
            for text_index, (_, spans) in enumerate(examples)
            for span in spans
        }
        triggers = (
            _TRIGGER_PATTERNS
            if all(itertools.starmap(_all_spans_contain_trigger, examples))
            else (_TOKEN_PATTERN,)
        )
        windows = list(_iter_token_windows((text for text, _ in examples), triggers))
        batches, unmatched_spans = [], set(gold_labels)
        for batch_slice in iter_slices(len(windows), _EXAMPLES_PER_BATCH):
            lattice, (text_indices, starts, ends, _) = _build_lattice(
                windows[batch_slice]
            )
            first = lattice.last - lattice.length + 1
            last = lattice.last
            span_keys = np.column_stack([text_indices[last], starts[first], ends[last]])
            labels = np.array(
                [gold_labels.get(tuple(key), 0) for key in span_keys.tolist()], int
            )
            unmatched_spans.difference_update(
                map(tuple, span_keys[labels > 0].tolist())
            )
            batches.append((lattice, labels))
        if unmatched_spans:
            warnings.warn(
                f"{len(unmatched_spans)} of {len(gold_labels)} spans split a token or exceed {MAX_TOKENS} "
                f"tokens, and cannot be learned (example, start, end): {sorted(unmatched_spans)}",
                stacklevel=2,
            )
        return cls(tuple(kinds), SemiMarkovCrf.train(batches, len(kinds) + 1), triggers)

    def find(self, texts: Iterable[str]) -> Iterator[tuple[int, Span]]:
        """Yield the text index and span of each entity detected in ``texts``."""
        batch, num_tokens = [], 0
        for window in _iter_token_windows(texts, self.triggers):
            batch.append(window)
            num_tokens += len(window.tokens)
            if num_tokens >= _TOKENS_PER_BATCH:
                yield from self._decode(batch)
                batch, num_tokens = [], 0
        if batch:
            yield from self._decode(batch)

    def _decode(self, windows: list[_TokenWindow]) -> Iterator[tuple[int, Span]]:
        lattice, token_metadata = _build_lattice(windows)
        text_indices, starts, ends, in_core = token_metadata.tolist()
        for first, last, label in self.field.decode(lattice):
            if in_core[first]:
                yield text_indices[first], Span(
                    self.kinds[label - 1], starts[first], ends[last]
                )


def _find_trigger_offsets(text: str, patterns: tuple) -> list[int]:
    return sorted(
        match.start() for pattern in patterns for match in pattern.finditer(text)
    )


def _all_spans_contain_trigger(text: str, spans: Sequence[Span]) -> bool:
    offsets = _find_trigger_offsets(text, _TRIGGER_PATTERNS)
    return all(
        any(span.start <= offset < span.end for offset in offsets) for span in spans
    )


def _iter_token_windows(
    texts: Iterable[str], patterns: tuple
) -> Iterator[_TokenWindow]:
    """Yield token windows around triggers, splitting long regions into overlapping windows."""
    for text_index, text in enumerate(texts):
        for start, end, triggers in _iter_trigger_regions(text, patterns):
            token_iter = _tokenize(text, start, end, triggers)
            tokens = []
            core_start = 0
            while True:
                window_size = core_start + _CORE_TOKENS + _CONTEXT_TOKENS
                tokens = tokens + list(
                    itertools.islice(token_iter, window_size - len(tokens))
                )
                if len(tokens) < window_size:
                    yield _TokenWindow(
                        text_index, tokens, range(core_start, len(tokens))
                    )
                    break
                yield _TokenWindow(
                    text_index, tokens, range(core_start, core_start + _CORE_TOKENS)
                )
                tokens = tokens[-2 * _CONTEXT_TOKENS :]
                core_start = _CONTEXT_TOKENS


def _iter_trigger_regions(
    text: str, patterns: tuple
) -> Iterator[tuple[int, int, list[int]]]:
    region_triggers = []
    start = 0
    end = 0
    token_end = 0
    for trigger in _find_trigger_offsets(text, patterns):
        if trigger < token_end:
            continue
        if trigger > end:
            context_start = (
                trigger - _CONTEXT_PATTERN.match(text[end:trigger][::-1]).end()
            )
            if text[end:context_start].strip():
                if region_triggers:
                    yield start, end, region_triggers
                region_triggers, start = [], context_start
        region_triggers.append(trigger)
        right_context = _CONTEXT_PATTERN.match(text, trigger)
        token_end = right_context.end(1)
        end = right_context.end()
    if region_triggers:
        yield start, end, region_triggers


def _tokenize(text: str, start: int, end: int, triggers: list[int]) -> Iterator[_Token]:
    trigger_index = 0
    for match in _TOKEN_PATTERN.finditer(text, start, end):
        prev_index = trigger_index
        while trigger_index < len(triggers) and triggers[trigger_index] < match.end():
            trigger_index += 1
        yield _Token(*match.span(), trigger_index > prev_index, match[0])


def _extract_token_features(token: str) -> tuple[int, ...]:
    """Return a token's shape hash, shape hash with length (for numbers), cue bit and digit count.

    Two partial Luhn checksums come last, for when an even or an odd number of digits follows.
    """
    digits = "" if token.isalpha() else extract_digits(token)
    lower = token.lower()
    if token.isalpha():
        shape = "a" if token[0] == lower[0] else "A" if token.isupper() else "Aa"
    elif digits:
        shape = "0" if token.isdigit() else "A0" if token.isupper() else "a0"
    else:
        shape = token
    sized_shape = f"{shape}:{min(len(token), 12)}" if shape in ("0", "A0") else shape
    cue = "street" if lower.endswith(("straße", "strasse")) else _CUE_BY_WORD.get(lower)
    cue_bit = 1 << list(CUE_WORDS).index(cue) if cue else 0
    luhn_sums = (
        (luhn_checksum(digits), luhn_checksum(f"{digits}0")) if digits else (0, 0)
    )
    return (
        zlib.crc32(shape.encode()),
        zlib.crc32(sized_shape.encode()),
        cue_bit,
        len(digits),
        *luhn_sums,
    )


def _build_lattice(windows: Sequence[_TokenWindow]) -> tuple[Lattice, np.ndarray]:
    """Return the candidate lattice and each token's text index, start, end and in-core flag."""
    boundary_row = (0,) * 11
    rows = []
    feature_cache = {}
    for text_index, tokens, core in windows:
        rows.append(boundary_row)
        for position, (start, end, is_trigger, text) in enumerate(tokens):
            token_features = feature_cache.get(text) or feature_cache.setdefault(
                text, _extract_token_features(text)
            )
            rows.append(
                (text_index, start, end, position in core, is_trigger, *token_features)
            )
    columns = np.array([*rows, boundary_row], np.int64).T
    sizes = np.array([len(window.tokens) for window in windows])
    boundaries = np.cumsum(sizes + 1) - sizes - 1
    space_before = np.append(True, columns[1, 1:] != columns[2, :-1])
    positions = np.arange(len(rows)) - np.repeat(boundaries, sizes + 1)
    candidates = _iter_candidate_spans(positions, space_before, *columns[4:])
    last, length, features = map(np.concatenate, zip(*candidates, strict=True))
    return Lattice(boundaries, sizes, last, length, features, MAX_TOKENS), columns[:4]


def _iter_candidate_spans(
    positions,
    space_before,
    is_trigger,
    shape,
    sized_shape,
    cue,
    digit_counts,
    *luhn_sums,
) -> Iterator[tuple]:
    """Yield the candidates' last token indices, lengths and span features for each span length.

    Each argument has one entry per token; ``positions`` are offsets from the sequence boundary.
    """
    token_class = _hash(shape, cue)
    cues_before = np.bitwise_or.reduce([np.roll(cue, lag) for lag in range(1, 4)])
    last_indices = np.arange(len(positions))
    shape_hash, class_hash, cues, total_digits, num_spaces, num_triggers = np.zeros(
        (6, len(positions)), np.int64
    )
    checksum = np.zeros_like(shape_hash)
    for length in range(1, MAX_TOKENS + 1):
        first_indices = np.maximum(last_indices - length + 1, 0)
        has_space = space_before[first_indices + 1] & (length > 1)
        shape_hash = _hash(shape_hash, sized_shape[first_indices], has_space)
        class_hash = _hash(class_hash, token_class[first_indices], has_space)
        checksum = (
            checksum
            + np.choose(total_digits % 2, [sums[first_indices] for sums in luhn_sums])
        ) % 10
        cues = cues | cue[first_indices]
        total_digits = total_digits + digit_counts[first_indices]
        num_spaces = num_spaces + has_space
        num_triggers = num_triggers + is_trigger[first_indices]
        last = np.flatnonzero((positions >= length) & (num_triggers > 0))
        first = first_indices[last]
        strong_cues = cues_before[first] & ~_HINT_CUE_MASK
        weak_cues = cues_before[first] & _HINT_CUE_MASK
        templates = (
            (np.zeros_like(last),),
            (shape_hash[last],),
            (shape_hash[last], checksum[last] == 0),
            (total_digits[last], checksum[last] == 0, shape[first], shape[last]),
            (class_hash[last],),
            (class_hash[last], strong_cues),
            (strong_cues, shape[first], shape[last]),
            (total_digits[last], strong_cues),
            (cues[last], num_spaces[last]),
            (cues[last], shape[first], token_class[last]),
            (token_class[first - 1], space_before[first], token_class[first]),
            (token_class[last], space_before[last + 1], token_class[last + 1]),
            (space_before[first], shape[first - 1]),
            (
                space_before[last + 1],
                shape[last + 1],
                space_before[np.minimum(last + 2, len(positions))],
            ),
            (class_hash[last], weak_cues, token_class[first - 1]),
            (class_hash[last], token_class[last + 1]),
        )
        hashes = np.column_stack(
            [
                _hash(*values, template_id)
                for template_id, values in enumerate(templates)
            ]
        )
        features = hashes.view(np.uint64) >> np.uint64(64 - FEATURE_BITS)
        yield last, np.full(len(last), length), features.astype(np.uint16)


def _hash(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    state = first.astype(np.uint64) * _HASH_MULTIPLIER
    for value in others:
        state = (
            (state ^ state >> np.uint64(29)) + np.asarray(value).astype(np.uint64)
        ) * _HASH_MULTIPLIER
    return state.view(np.int64)
