"""Detects and collapses consecutively repeated word sequences (tandem repeats) in text.

A *run* is a maximal periodic span of words, reported with its smallest period. For each period,
candidate positions are sampled at the largest stride that still hits every run of the minimum
length. The sample counts follow the harmonic series, so a text of n words has about n log n
candidates. Each is extended in both directions with exact longest common extension queries on a
grammar of the text: see :mod:`.recompression`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tripleloom.llm.arrays import distinct_rows, concat_ranges, run_start_mask
from tripleloom.llm.batches import as_bytes, make_chunked_udf, list_array, struct_array
from tripleloom.llm.corpus import unique_column_name
from tripleloom.llm.recompression import Grammar
from tripleloom.llm.words import WHITESPACE, TokenizedTexts

# Periods are searched in bands that grow by this factor. Each band has about one candidate per word.
_BAND_GROWTH = 16
_RESULT_TYPE = (
    "n_words long, runs array<struct<start:long,length:long,period:long>>, text string"
)


@dataclass(frozen=True)
class RepetitionConfig:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("A run repeats its period at least twice")

    def shortest(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * periods)


def collapse_runs(
    docs: DataFrame, repetition: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Add the three fields of :func:`analyse_periodic_runs` as columns, overwriting existing ones.

    Rows are processed independently during the scan, regardless of id and with no shuffle.
    """
    temp_col = unique_column_name(docs)
    analysed_df = docs.withColumn(temp_col, analyse_periodic_runs("text", repetition))
    return analysed_df.withColumns(
        {f: col(temp_col)[f] for f in ("n_words", "runs", "text")}
    ).drop(temp_col)


def analyse_periodic_runs(
    text: Column | str, repetition: RepetitionConfig = RepetitionConfig()
) -> Column:
    """Return a struct of a full text's ``n_words``, its ``runs``, and the collapsed ``text``.

    Words are split on ASCII whitespace, compared exactly, and indexed from 0. Runs have a
    ``start``, ``length`` and ``period``, are sorted by start and period, and may overlap. A word is
    removed, along with its preceding whitespace, if any run contains it beyond that run's first
    period; everything else is unchanged. A null text is treated as empty and has no runs.
    """
    return make_chunked_udf(
        lambda: partial(_analyse_batch, repetition=repetition), _RESULT_TYPE
    )(text)


def find_runs(words: TokenizedTexts, repetition: RepetitionConfig) -> list[np.ndarray]:
    """Return the text index, start, length and period of every run in a batch.

    Runs are sorted by text index, start and period.
    """
    # Unique sentinels before and after each text stop extensions at text boundaries.
    sentinels = len(words.vocabulary()) + np.arange(len(words.offsets))
    sequence = np.insert(words.ids(), words.offsets, sentinels)
    text_starts = words.offsets[:-1] + np.arange(1, len(words.offsets))
    grammar = Grammar(sequence)
    max_periods = words.counts // repetition.min_repeats

    starts = ends = periods = np.zeros(0, np.int64)
    band_start = 1
    while band_start <= max_periods.max(initial=0):
        n_periods = np.clip(
            max_periods - band_start + 1, 0, band_start * (_BAND_GROWTH - 1)
        )
        spans = np.repeat(text_starts, n_periods), np.repeat(words.counts, n_periods)
        band_periods = concat_ranges(np.full(len(n_periods), band_start), n_periods)
        pos, period = _find_candidates(sequence, *spans, band_periods, repetition)
        is_new = ~_is_covered_by_run(pos, period, starts, ends, periods)
        pos, period = pos[is_new], period[is_new]
        start = pos - grammar.agree_before(pos, pos + period)
        end = pos + period + grammar.agree_after(pos, pos + period)
        new_runs = np.stack([start, end, period])[
            :, end - start >= repetition.shortest(period)
        ]
        starts, ends, periods = distinct_rows(
            *np.hstack([[starts, ends, periods], new_runs])
        )
        band_start *= _BAND_GROWTH

    # A span is also found at multiples of its period. Keep the smallest period, which sorts first.
    is_min_period = run_start_mask(starts, ends)
    starts, periods, ends = distinct_rows(
        starts[is_min_period], periods[is_min_period], ends[is_min_period]
    )
    text_indices = np.searchsorted(text_starts, starts, "right") - 1
    return [text_indices, starts - text_starts[text_indices], ends - starts, periods]


def _find_candidates(
    sequence: np.ndarray,
    text_starts: np.ndarray,
    text_lengths: np.ndarray,
    periods: np.ndarray,
    repetition: RepetitionConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampled positions whose word repeats one period later, and their periods."""
    # The shortest valid run has this many consecutive words that repeat, so one is always sampled.
    strides = repetition.shortest(periods) - periods
    n_samples = (text_lengths - periods) // strides
    grid_ids = np.repeat(np.arange(len(n_samples)), n_samples)
    pos = (
        text_starts[grid_ids]
        - 1
        + concat_ranges(np.ones_like(n_samples), n_samples) * strides[grid_ids]
    )
    matches = np.flatnonzero(sequence[pos] == sequence[pos + periods[grid_ids]])
    pos, period, stride = (
        pos[matches],
        periods[grid_ids[matches]],
        strides[grid_ids[matches]],
    )
    prev_matches, next_matches = (
        sequence[pos + step] == sequence[pos + period + step] for step in (-1, 1)
    )
    may_extend = prev_matches | next_matches | (stride == 1)
    return pos[may_extend], period[may_extend]


def _is_covered_by_run(
    pos: np.ndarray,
    period: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    periods: np.ndarray,
) -> np.ndarray:
    """Flag candidates inside a known run whose period divides theirs, as they would duplicate it."""
    if not len(starts):
        return np.zeros(len(pos), bool)
    is_running_max = ends == np.maximum.accumulate(ends)
    starts, ends, periods = (
        column[is_running_max] for column in (starts, ends, periods)
    )
    run_idx = np.searchsorted(starts, pos, "right") - 1
    return (
        (run_idx >= 0)
        & (pos + period < ends[run_idx])
        & (period % periods[run_idx] == 0)
    )


def _analyse_batch(column: pa.Array, repetition: RepetitionConfig) -> pa.Array:
    texts = as_bytes(column)
    words = TokenizedTexts(texts, WHITESPACE)
    text_indices, starts, lengths, periods = find_runs(words, repetition)
    prev_word = words.offsets[text_indices] + starts - 1
    keep_mask = np.ones(len(words.data), bool)
    for drop_range in zip(
        words.ends[prev_word + periods].tolist(),
        words.ends[prev_word + lengths].tolist(),
    ):
        keep_mask[slice(*drop_range)] = False
    for text_idx in np.unique(text_indices).tolist():
        text_mask = keep_mask[words.text_starts[text_idx] :][: len(texts[text_idx])]
        texts[text_idx] = np.frombuffer(texts[text_idx], np.uint8)[text_mask].tobytes()
    runs = struct_array(start=starts, length=lengths, period=periods)
    return struct_array(
        n_words=words.counts,
        runs=list_array(runs, np.bincount(text_indices, minlength=len(texts))),
        text=pa.array(texts, pa.binary()).view(pa.string()),
    )
