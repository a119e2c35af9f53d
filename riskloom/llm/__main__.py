"""Command-line entry point for the corpus jobs: ``python -m riskloom.llm JOB ...``."""

from riskloom.cli import main
from riskloom.llm import queries

JOBS = (
    queries.document_toxicity,
    queries.document_quality,
    queries.near_duplicate_documents,
    queries.repeated_passage_removal,
    queries.benchmark_contamination,
    queries.document_personal_data,
    queries.document_secrets,
    queries.source_mix,
    queries.add_token_counts,
    queries.nearest_embeddings,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
