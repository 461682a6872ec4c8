"""Small corpora for the tests, and plain Python versions of what several operators share."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

# Names that the operators use for their own columns.
CLASHING_COLUMNS = (
    "row length prefix digest maybe_wanted _word keep_id kept fingerprint component_id text_hash entry "
    "block part place turn queue draw size position score held_out label found token_ids n_tokens start spans sequence"
).split()

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    | {name: pa.string() for name in CLASHING_COLUMNS}
)
LABELS = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def random_text(words: int, seed: int) -> str:
    """Made-up words that no other seed gives in the same order."""
    chance = random.Random(seed)
    return " ".join(
        "".join(chance.choices("aeinorst", k=chance.randint(2, 7)))
        for _ in range(words)
    )


def make_doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    named = {"doc_id": doc_id, "text": text, "lang": lang, "source": source}
    return named | dict.fromkeys(CLASHING_COLUMNS, "extra")


# Made-up rows on the edge of every rule.
EDGE_CASE_DOCS = [
    make_doc(-5, None),
    make_doc(-4, "", source=None),
    make_doc(-3, " \t\n\x0b\x0c\r ", lang=None),
    make_doc(-2, "12 345 !?"),
    make_doc(-1, "One"),
    make_doc(2**40, "oNE", source=""),
    make_doc(
        2**40 + 1,
        "Été  à\u00a0İstanbul\u2003 ΟΔΟΣ \x1c 😀\u0301 it's\n\n  <|endoftext|> \x00 ",
        lang="fr",
    ),
    make_doc(
        2**40 + 2,
        "été  à\u00a0İstanbul\u2003 ΟΔΟΣ \x1c 😀\u0301 it's\n\n  <|endoftext|> \x00 ",
        lang="fr",
    ),
    make_doc(None, random_text(40, 1), source=None),
    make_doc(None, random_text(40, 2)),
    make_doc(None, random_text(40, 2)),
    make_doc(None, None, lang=None, source=None),
    make_doc(2**41, random_text(40, 1).upper()),
    make_doc(2**41 + 1, random_text(30, 3)),
    make_doc(2**41 + 1, random_text(30, 3)),
    make_doc(2**41 + 1, random_text(30, 4)),
    make_doc(2**41 + 2, random_text(60_000, 5)),
    make_doc(2**41 + 3, random_text(60_000, 5)[:-1] + "X"),
    make_doc(2**41 + 4, "a" * 20_000),
]


def write_table(
    folder: Path, name: str, rows: Sequence[dict], schema: pa.Schema
) -> str:
    """Write the rows as three files, so that they are read in several partitions."""
    table = folder / f"{name}.parquet"
    table.mkdir(parents=True)
    for part in range(3):
        pq.write_table(
            pa.Table.from_pylist(list(rows[part::3]), schema), table / f"{part}.parquet"
        )
    return str(folder)


def write_documents(folder: Path, docs: Sequence[dict]) -> str:
    return write_table(folder, "documents", docs, DOCUMENTS)


def read_rows(folder: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Rows without their order, but with their repeats."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def connected_components(
    nodes: Iterable[Hashable], links: Iterable[tuple]
) -> dict[Hashable, set]:
    """For each node, all nodes that links lead to."""
    groups = {node: {node} for node in nodes}
    for left, right in links:
        if groups[left] is not groups[right]:
            joined = groups[left] | groups[right]
            groups.update(dict.fromkeys(joined, joined))
    return groups


def least(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
