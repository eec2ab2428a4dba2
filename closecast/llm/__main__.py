"""Command-line entry point for the corpus jobs."""

from closecast.cli import main
from closecast.llm import jobs

COMMANDS = (
    jobs.document_fingerprints,
    jobs.secret_spans,
    jobs.quality_scores,
    jobs.archived_pages,
    jobs.url_verdicts,
    jobs.curriculum_mix,
    jobs.nearest_vectors,
    jobs.near_duplicate_classes,
    jobs.packed_pieces,
    jobs.packed_conversations,
    jobs.personal_data_spans,
    jobs.simhash_classes,
    jobs.benchmark_matches,
    jobs.collocations,
)

if __name__ == "__main__":
    raise SystemExit(
        main(commands={job.__name__: job for job in COMMANDS}, package="closecast.llm")
    )
