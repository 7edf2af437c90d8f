"""The command line of the corpus jobs: ``python -m gapwright.llm <job> --data-dir ...``."""

from gapwright.cli import main
from gapwright.llm import jobs

JOBS = (
    jobs.maxscore_neighbours,
    jobs.toxicity_scores,
    jobs.near_duplicate_components,
    jobs.near_duplicate_link_counts,
    jobs.quality_scores,
    jobs.source_mix_usage,
    jobs.formatted_conversations,
    jobs.pseudonymised_documents,
    jobs.packed_pieces,
    jobs.quality_rule_verdicts,
    jobs.language_predictions,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
