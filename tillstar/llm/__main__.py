"""Run one corpus query: `python -m tillstar.llm <query> <data> <output>`."""

from __future__ import annotations

import argparse

from tillstar.llm import queries
from tillstar.session import build_session

parser = argparse.ArgumentParser(
    prog="python -m tillstar.llm", description="Report on every row of a corpus."
)
parser.add_argument("query", choices=queries.__all__)
parser.add_argument(
    "data", help="folder of the tables documents, labels and embeddings"
)
parser.add_argument("output", help="new folder to write the result to, as Parquet")
arguments = parser.parse_args()
getattr(queries, arguments.query)(build_session(), arguments.data).write.parquet(
    arguments.output
)
