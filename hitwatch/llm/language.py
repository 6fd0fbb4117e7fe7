"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hitwatch.llm.documents import with_struct_fields
from hitwatch.llm.texts import (
    SPACE,
    Characters,
    chunks,
    apply_chunked_udf,
    sanitize_text,
    segment_sums,
    make_struct_array,
)

UNDETERMINED = "und"

# These limits cap the collected and broadcast matrix at 64 MiB.
HASH_BITS = 16
MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageModel:
    """Language log priors, and log probabilities by language (row) and n-gram bucket (column)."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    widths: tuple[int, ...]


def train_language_model(
    docs: DataFrame, *, widths: Sequence[int] = (1, 2, 3, 4), smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on n-gram counts from the full text of every document with a ``lang`` label.

    Counts are pre-aggregated per task, so a dominant language does not skew the shuffle. Rows with
    a null text or language are skipped. Duplicate rows are counted each time they occur.
    """
    labelled_docs = docs.where(col("lang").isNotNull())
    lang_counts = sorted(labelled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    languages = [language for language, _ in lang_counts]
    count_ngrams = partial(_count_ngrams, languages=languages, widths=widths)
    cells = (
        labelled_docs.select(sanitize_text().alias("text"), "lang")
        .mapInArrow(count_ngrams, "cell long, grams long")
        .groupBy("cell")
        .agg(F.sum("grams").alias("grams"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**HASH_BITS))
    counts.flat[cells["cell"].to_numpy()] = cells["grams"].to_numpy()
    non_empty_rows = np.flatnonzero(counts.any(axis=1))
    counts = counts[non_empty_rows] + smoothing
    doc_counts = np.array(
        [lang_counts[index]["count"] for index in non_empty_rows], float
    )
    return LanguageModel(
        languages=[languages[index] for index in non_empty_rows],
        log_priors=np.log(doc_counts / doc_counts.sum()),
        log_probabilities=np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
        widths=tuple(widths),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and its posterior ``score``.

    Each row is scored independently from its text alone. Null texts and texts without letters get
    ``und`` with score 0, as do all texts if the model has no languages. Ties go to the language
    whose name sorts first.
    """
    predict = partial(
        _predict,
        languages=model.languages,
        log_priors=model.log_priors,
        matrix=docs.sparkSession.sparkContext.broadcast(model.log_probabilities),
        widths=model.widths,
    )
    return with_struct_fields(
        docs,
        apply_chunked_udf(predict, "lang_pred string, score double", sanitize_text()),
    )


def _fold_to_letter(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )


def _hash_ngrams(
    texts: pa.Array, widths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return (text, bucket) n-gram cells for texts containing letters, and a mask of such texts."""
    letters = Characters.of(texts).folded(_fold_to_letter).padded(1)
    has_letter = letters.count(str.isalpha) > 0
    letters = letters.without(np.repeat(~has_letter, np.diff(letters.offsets)))
    return letters.gram_cells(widths, HASH_BITS), has_letter


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], languages: list[str], widths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(int)
    for batch in batches:
        for texts, labels in chunks(batch.columns):
            for language in labels.unique():
                cells, _ = _hash_ngrams(
                    texts.filter(pc.equal(labels, language)), widths
                )
                buckets = cells & np.uint32(2**HASH_BITS - 1)
                counts[language.as_py()] += np.bincount(buckets, minlength=2**HASH_BITS)
    for language, ngram_counts in counts.items():
        non_empty_buckets = np.flatnonzero(ngram_counts)
        cells = languages.index(language) << HASH_BITS | non_empty_buckets
        yield pa.record_batch({"cell": cells, "grams": ngram_counts[non_empty_buckets]})


def _predict(
    texts: pa.Array,
    languages: list[str],
    log_priors: np.ndarray,
    matrix: Broadcast,
    widths: Sequence[int],
) -> pa.Array:
    """Predict languages by multiplying the chunk's CSR count matrix with the model matrix."""
    if not languages:
        return make_struct_array(
            lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
        )
    cells, has_letter = _hash_ngrams(texts, widths)
    cells, counts = np.unique(cells, return_counts=True)
    offsets = np.searchsorted(
        cells >> HASH_BITS, np.arange(len(texts) + 1, dtype=np.uint32)
    )
    buckets, counts = cells.astype(np.intp) % 2**HASH_BITS, counts.astype(float)
    log_scores = np.stack(
        [segment_sums(row.take(buckets) * counts, offsets) for row in matrix.value]
    )
    log_scores += log_priors[:, None]
    posterior = 1 / np.exp(log_scores - log_scores.max(axis=0)).sum(axis=0)
    best_idx = np.where(has_letter, log_scores.argmax(axis=0), len(languages))
    return make_struct_array(
        lang_pred=pa.array([*languages, UNDETERMINED]).take(best_idx),
        score=posterior * has_letter,
    )
