"""Run a text query on a data folder, and write its result to a new Parquet folder or show its first rows."""

import argparse

from meteolake.catalogue import get_module_queries
from meteolake.llm import queries
from meteolake.session import build_session

queries_by_name = get_module_queries(queries)
parser = argparse.ArgumentParser(prog="meteolake.llm", description=__doc__)
parser.add_argument("name", choices=queries_by_name)
parser.add_argument("--data-dir", required=True)
parser.add_argument("--output")
options = parser.parse_args()

result = queries_by_name[options.name](
    build_session(f"meteolake-{options.name}"), options.data_dir
)
if options.output:
    result.write.parquet(options.output)
else:
    result.show(truncate=60)
