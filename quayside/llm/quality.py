"""Score the quality of documents by boosted trees over statistics of their text."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quayside.llm.boosting import Trees, fit_trees
from quayside.llm.words import text_slices

# Shares of a text's characters that each pattern covers.
CHARACTERS = (r"\p{Lu}", r"\p{Ll}", r"\p{N}", r"[.,;:]", r"[!?]", r"[^\p{L}\p{N}\s.,;:!?]", r"[|<>{}\[\]\\]", r"\n")
_SEGMENT = 1 << 16


def _repetition(text: str) -> list[float]:
    """How much of a text its words, lines and longer passages repeat."""
    words, lines = text.split(), text.split("\n")
    data = text.encode()
    # Segments bound the memory of a very long text; the packer's window is shorter.
    packed = sum(len(zlib.compress(data[a : a + _SEGMENT], 1)) for a in range(0, len(data), _SEGMENT))
    same = sum(a == b for a, b in zip(words, words[1:]))
    return [
        len(words),
        len(text) / (len(words) + 1),
        len(set(words)) / (len(words) + 1) ** 0.8,
        same / (len(words) + 1),
        len(set(lines)) / len(lines),
        packed / (len(data) + 20),
    ]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of features per text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    length = pc.add(pc.utf8_length(texts).to_numpy(zero_copy_only=False), 1)
    shares = [pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False) / length for pattern in CHARACTERS]
    repeated = np.array([_repetition(t) for t in texts.to_pylist()], float).reshape(-1, 6)
    return np.column_stack([*shares, repeated])


def append_column(docs: DataFrame, name: str, values: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """``docs`` with a column of doubles computed from slices of ``text``; one of that name is replaced."""
    docs = docs.drop(name)
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _ in text_slices(batch, "text"):
                yield pa.record_batch([*part.columns, pa.array(values(part.column("text")), pa.float64())], names=[*part.schema.names, name])

    return docs.mapInArrow(added, schema)


def features_of(sample: DataFrame, features: Callable[[pa.Array], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a bounded ``sample(text, label)``, in a fixed order."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _ in text_slices(batch, "text"):
                yield pa.record_batch([part.column("label"), pa.array(list(features(part.column("text"))), pa.list_(pa.float64()))], names=["label", "x"])

    found = sample.select("text", "label").mapInArrow(rows, "label int, x array<double>").toPandas()
    width = features(pa.array([""])).shape[1]
    x, y = np.array(found.x.tolist(), float).reshape(-1, width), found.label.to_numpy(float)
    order = np.lexsort([*x.T, y])
    return x[order], y[order]


def train_quality(sample: DataFrame) -> Trees:
    """Learn from ``sample(text, label)``, which must be small enough for one machine."""
    return fit_trees(*features_of(sample, text_statistics))


def score_quality(docs: DataFrame, model: Trees, column: str = "score") -> DataFrame:
    """``docs(text, ...)`` with the odds (0 to 1) that a text deserves label 1.

    Null and empty texts are scored alike, by the statistics of an empty text.
    """
    return append_column(docs, column, lambda texts: model.probability(text_statistics(texts)))
