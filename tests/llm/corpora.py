"""Small test corpora and related helpers. All texts are synthetic."""

import hashlib
import random
import tracemalloc

from pyspark.sql import functions as F

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row content digest position bytes doc start anchor suspects fingerprint component "
    "features label score ids notices n_words secrets kept removed decoded offset"
).split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate a deterministic sequence of nonsense words that differs for each seed."""
    rng = random.Random(seed)
    syllables = ["an", "re", "ti", "ou", "sch", "é", "ño", "th", "lo", "mi"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and very long texts, and duplicate texts, rows and IDs."""
    shared_text = generate_text(60, seed=1)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, None),
        (None, generate_text(50, seed=2)),
        (None, shared_text),
        (4, shared_text),
        (5, shared_text.replace("an", "AN")),
        (6, f"{generate_text(30, seed=3)} {shared_text} {generate_text(30, seed=4)}"),
        *[(7, generate_text(70, seed=5))] * 3,
        (8, generate_text(40, seed=6)),
        (8, generate_text(40, seed=7)),
        (-9, "one"),
        (10, "漢字かな🙂\x00\u00a0e\u0301 " * 30),
        (11, "a" * 3000),
        (2**62, generate_text(30_000, seed=8)),
        *((100 + i, generate_text(45, seed=9)) for i in range(30)),
    ]


def create_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) rows and add all ``CONFLICTING_COLUMNS``."""
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(result_df, *replaced_columns: str) -> bool:
    """Return whether all conflicting columns except ``replaced_columns`` are preserved unchanged."""
    columns = [name for name in CONFLICTING_COLUMNS if name not in replaced_columns]
    return [list(row) for row in result_df.select(*columns).distinct().collect()] == [
        columns
    ]


def measure_peak_bytes(func, *args) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy during a call."""
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
