"""Brute-force Python reference implementations of the operators."""

import base64
import operator
import re
from fractions import Fraction
from functools import cache
from hashlib import sha256
from itertools import combinations, groupby
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from tripleloom.llm.byte_bpe import SPLIT_PATTERN
from tripleloom.sources.vocabularies import resolve_vocabulary_path


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def positions_to_spans(positions: set[int]) -> list[dict]:
    runs = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [
        {"start": run[0][1], "end": run[-1][1] + 1}
        for run in (list(r) for _, r in runs)
    ]


def find_repeated_positions(texts: dict, width: int) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        ngrams = windows(split_words(texts[doc_id]), width)
        removed[doc_id] = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(width)
        }
        seen.update(ngrams)
    return removed


def find_benchmark_hits(
    text: str | None, items: list[tuple], width: int
) -> tuple[set[int], set]:
    positions, matched_ids = set(), set()
    for item_id, item in items:
        size = min(width, len(split_normalized_words(item)))
        item_ngrams = (
            set(windows(split_normalized_words(item), size)) if size else set()
        )
        for start, ngram in enumerate(windows(split_normalized_words(text), size)):
            if ngram in item_ngrams:
                positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return positions, matched_ids


def shingles(text: str | None) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return set(windows(words, min(5, len(words)))) if words else set()


def near_duplicate_groups(texts: dict, threshold: str) -> dict[int, int]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    group = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= Fraction(threshold) * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            low, high = sorted([group[left], group[right]])
            group.update(
                {
                    doc_id: low
                    for doc_id in group
                    if group[doc_id] == high and low != high
                }
            )
    return group


@cache
def tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_vocabulary_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def tokenizer(name: str) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def find_tandem_repeats(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) per tandem repeat, sorted by start and period."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = bytes(map(operator.eq, words, words[period:]))
        min_matches = max(min_words, min_repeats * period) - period
        for match in re.finditer(b"\x01+", match_mask):
            if len(match[0]) >= min_matches:
                periods.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def summarize_tandem_repeats(words: list[bytes]) -> tuple:
    runs = find_tandem_repeats(words)
    best = min(
        runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None
    )
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return (
        len(runs),
        *((*best, 1000 * best[1] // best[2]) if best else [None] * 4),
        sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest(),
        sha256(
            b" ".join(word for n, word in enumerate(words) if n not in dropped)
        ).hexdigest(),
    )
