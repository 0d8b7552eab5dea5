"""Command-line entry point for the training data jobs."""

from __future__ import annotations

from collections.abc import Sequence

from tripleloom.cli import run_job_cli
from tripleloom.llm import jobs

_JOBS = (
    jobs.page_texts,
    jobs.url_verdicts,
    jobs.toxicity_scores,
    jobs.near_duplicate_groups,
    jobs.repeated_words,
    jobs.collapsed_documents,
    jobs.benchmark_overlap,
    jobs.bpe_round_trip,
    jobs.token_lengths,
    jobs.token_files,
    jobs.top_inner_products,
    jobs.whitened_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    run_job_cli("tripleloom.llm", {job.__name__: job for job in _JOBS}, argv)


if __name__ == "__main__":
    main()
