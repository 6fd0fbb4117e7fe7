"""Synthetic corpus builders and pure Python reference implementations shared across tests."""

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = """
    ba be bo da di du fa fe ka ki ko la li lu ma me mo na ni pa pe ra ri sa so ta tu
""".split()

# Edge-case inputs that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "x",
    "12345 67890",
    "!!! ### $$$",
    "a\x00b \x1c c d e \x85",
    "İstanbul STRASSE Straße ǅ ΣΑΣ",
    "日本語のテキスト 😀😀 é",
    "<|endoftext|> it's   we'll \n\n\n  end  ",
    "word " * 60,
    "line one\nline one\r\nline one\n\n\n \n \nline one",
]


def generate_text(
    rng: random.Random, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    """Generate a text of ``num_words`` random synthetic words."""
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with up to ``num_edits`` random words replaced."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"z{generate_text(rng, 1)}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from ``(id, text)`` tuples."""
    schema = pa.schema({id_col: pa.int64(), "text": pa.string()})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts))


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    """Return the lowercase alphanumeric tokens in ``text``."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def runs(words: list[str], width: int) -> list[tuple[str, ...]]:
    """Return all shingles (n-grams) of ``width`` consecutive words."""
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def brute_force_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def levenshtein(a: str, b: str) -> int:
    """Compute the edit distance by evaluating the full dynamic programming table."""
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b):
            row.append(
                min(prev_row[j] + (left != right), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]
