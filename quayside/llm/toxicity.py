"""Score the toxicity of documents by boosted trees over a learned lexicon's use.

The lexicon holds words and word stems that labelled toxic documents use and
others don't. It is learned from one half of the sample and the trees from the
other, so that the trees see the lexicon as new documents will show it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.boosting import Trees, fit_isotonic, fit_trees
from quayside.llm.quality import append_column, features_of
from quayside.llm.words import text_slices

#: Most entries of the lexicon.
LEXICON = 2_000
STEMS = (4, 5, 6)
# Pronouns that address a reader, in English, German, French and Spanish.
ADDRESS = frozenset("you your yours u ur du dich dir dein deine tu toi te ton ta tes vous votre usted ustedes ti".split())
# Signs that stand for letters in disguised words.
DISGUISE = str.maketrans("01345780@$!|+", "oieastboasiit")
NEAR = 3
_WORD = re.compile(r"\S+")
_LETTER = re.compile(r"[^\W_]")
_INSIDE = re.compile(r"[\W_]+")


def plain_word(word: str) -> str:
    """A word in lower case without the punctuation around it."""
    word = word.lower()
    if word.isalnum():
        return word
    # Each end is searched once, so that long runs of signs take no longer than other text.
    first, last = _LETTER.search(word), _LETTER.search(word[::-1])
    return word[first.start() : len(word) - last.start()] if first else ""


def _terms(word: str) -> list[str]:
    """A word and its stems, each marked by an asterisk."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n)]


def _document_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in text_slices(batch, "text"):
            terms = [sorted({t for w in {plain_word(w) for w in text.decode().split()} if w for t in _terms(w)}) for text in texts]
            yield pa.record_batch([part.column("label"), pa.array(terms, pa.list_(pa.string()))], names=["label", "terms"])


def learn_lexicon(sample: DataFrame, most: int = LEXICON) -> dict[str, float]:
    """Terms of ``sample(text, label)`` that speak most for label 1, with their log-odds."""
    terms = sample.select("text", "label").mapInArrow(_document_terms, "label int, terms array<string>").select("label", F.explode("terms").alias("term"))
    used = terms.groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).where("toxic >= 3")
    classes = sample.agg(F.sum("label"), F.count("*")).first()
    ones, n = classes[0] or 0, classes[1]
    odds = F.log((F.col("toxic") + 0.1) / (ones + 1)) - F.log((F.col("n") - F.col("toxic") + 0.1) / (n - ones + 1))
    rows = used.withColumn("odds", odds).where("odds > 3").orderBy(F.desc("odds"), F.desc("toxic"), "term").limit(most).collect()
    return {r.term: r.odds for r in rows}


@dataclass
class ToxicityModel:
    """A lexicon, trees over its use, and the calibration of their scores."""

    lexicon: dict[str, float]
    trees: Trees | None = None
    calibration: tuple[np.ndarray, np.ndarray] | None = None

    def _weight(self, word: str) -> tuple[float, bool]:
        """Log-odds of a word (0 outside the lexicon), and whether it was disguised."""
        plain = plain_word(word)
        found = max((self.lexicon.get(t, 0.0) for t in _terms(plain)), default=0.0)
        if found or plain.isalpha():
            return found, False
        bare = _INSIDE.sub("", word.lower().translate(DISGUISE))
        return max((self.lexicon.get(t, 0.0) for t in _terms(bare)), default=0.0), True

    def features(self, texts: pa.Array) -> np.ndarray:
        """One row per text: lexicon use, address nearby, capitals, punctuation, disguise."""
        texts = texts.cast(pa.large_string()).fill_null("")
        length = pc.utf8_length(texts).to_numpy(zero_copy_only=False) + 1
        shares = [pc.count_substring_regex(texts, p).to_numpy(zero_copy_only=False) / length for p in (r"\p{Lu}", r"[!?]", r"[^\p{L}\p{N}\s]")]
        known: dict[str, tuple[float, bool]] = {}
        rows = []
        for text in texts.to_pylist():
            words = text.split()
            for w in set(words):
                if w not in known:
                    known[w] = self._weight(w)
            hits = [i for i, w in enumerate(words) if known[w][0]]
            weights = [known[words[i]][0] for i in hits]
            addressed = sum(any(plain_word(w) in ADDRESS for w in words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
            n = len(words) + 1
            rows.append([len(hits), len({words[i].lower() for i in hits}), len(hits) / n, sum(weights) / n, max(weights, default=0), addressed / n, sum(known[words[i]][1] for i in hits) / n, np.log(n)])
        return np.column_stack([*shares, np.array(rows, float).reshape(-1, 8)])

    def probability(self, texts: pa.Array) -> np.ndarray:
        return np.interp(self.trees.probability(self.features(texts)), *self.calibration)


def train_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn from ``sample(doc_id, text, label)``, which must be small enough for one machine."""
    part = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    model = ToxicityModel(learn_lexicon(sample.where(part == 0)))
    x, y = features_of(sample.where(part == 1), model.features)
    third = np.random.default_rng(3).permutation(len(y)) % 3 == 0
    model.trees = fit_trees(x[~third], y[~third], depth=3)
    model.calibration = fit_isotonic(model.trees.probability(x[third]), y[third])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``docs(text, ...)`` with the odds (0 to 1) that a text is toxic.

    Null and empty texts are scored alike, as texts without any word.
    """
    return append_column(docs, column, model.probability)
