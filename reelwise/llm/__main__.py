"""Command-line entry point for the corpus queries: ``python -m reelwise.llm``."""

import argparse

from reelwise.cli import discover_queries
from reelwise.llm import queries
from reelwise.session import build_session

available_queries = discover_queries([queries])
parser = argparse.ArgumentParser(
    prog="reelwise.llm", description="Run one corpus query."
)
parser.add_argument("name", choices=available_queries)
parser.add_argument(
    "--input", required=True, help="the folder with documents, labels and benchmark"
)
parser.add_argument(
    "--output", help="a new folder for the result; without it, the first rows are shown"
)
options = parser.parse_args()

result = available_queries[options.name](build_session(), options.input)
if options.output:
    result.write.parquet(options.output)
else:
    result.show(truncate=60)
