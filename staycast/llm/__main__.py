"""CLI for the corpus jobs: ``python -m staycast.llm <job> <input folder> [options]``."""

from staycast.cli import JobCli
from staycast.llm import jobs

_JOBS = (
    jobs.archive_pages,
    jobs.extract_page_texts,
    jobs.score_quality,
    jobs.score_toxicity,
    jobs.group_similar_documents,
    jobs.group_similar_embeddings,
    jobs.nearest_embeddings,
    jobs.mix_documents,
    jobs.shard_documents,
    jobs.pack_documents,
)

COMMANDS = JobCli(
    "staycast.llm",
    "Prepare a text corpus for training.",
    {job.__name__: job for job in _JOBS},
)

if __name__ == "__main__":
    COMMANDS.run()
