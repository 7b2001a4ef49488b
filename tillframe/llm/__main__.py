"""Command-line entry point for the corpus jobs: ``python -m tillframe.llm``."""

from collections.abc import Sequence
from functools import partial

from tillframe.cli import batch, build_parser, run
from tillframe.llm.jobs import JOBS

OPTION_HELP = {
    "data_dir": "folder of the documents, labels, benchmark and conversations tables",
    "output": "folder to write to",
    "shingle_words": "words in a shingle",
    "min_percent": "least Jaccard similarity of linked documents",
    "bands": "buckets that each document is put in",
    "band_rows": "hashes that must agree to share a bucket",
    "window_words": "shortest quote that counts",
    "min_words": "shortest repeat that is removed",
    "max_disclosure": "share of an entity's information that a term may reveal",
    "context_words": "greatest distance at which a term occurs with an entity",
    "min_contexts": "fewest documents and wordings that count as evidence",
    "protected": "further words or phrases to protect",
    "max_gap": "most characters between the parts of a credential",
    "strata": "columns whose values get cutoffs of their own",
    "max_false_rejection": "share of the good documents that may be rejected",
    "confidence": "chance that this holds in every stratum",
    "tokenizer": "path of the tokenizer's file",
    "limit": "flag documents with more tokens than this",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    add_commands = partial(batch.add_commands, jobs=JOBS, option_help=OPTION_HELP)
    run(
        build_parser(
            "tillframe.llm", "Prepare a text corpus for training.", [add_commands]
        ),
        argv,
    )


if __name__ == "__main__":
    main()
