"""Small test corpora. All text is synthetic."""

import hashlib
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    *(
        "doc_key",
        "salt",
        "node",
        "count",
        "start",
        "end",
        "kind",
        "row",
        "stratum",
        "_stratum",
    ),
    *(
        "spans",
        "score",
        "predicted",
        "n_words",
        "n_tokens",
        "kept",
        "repeats",
        "segment",
        "a.b",
    ),
)
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vä wé zo".split()


def random_words(seed: object, count: int) -> list[str]:
    """Generate mostly unique synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(seed: object, count: int) -> str:
    """Generate a string of space-separated synthetic words."""
    return " ".join(random_words(seed, count))


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return edge-case (id, text) pairs that every operator must handle."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (None, random_text("no id", 60)),
        (None, None),
        (903, random_text("twice", 70)),
        (903, random_text("twice", 70)),
        (904, random_text("one text", 55)),
        (904, random_text("another text", 55)),
        (905, random_text("long", 60_000)),
        (906, "again " * 5_000),
        (907, "x" * 100_000),
        (908, "\ufeffÉCOLE\u00a0école 😀\x00 \u2028字字\u0085 e\u0301"),
        (-(2**63), "one"),
    ]


def with_clashing_columns(table: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return table.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in ``data_dir`` as a list of tuples."""
    table = pq.read_table(Path(data_dir, f"{name}.parquet"), columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def sha256(text: str) -> str:
    """Return the lowercase SHA-256 hex digest of the UTF-8 encoded text."""
    return hashlib.sha256(text.encode()).hexdigest()
