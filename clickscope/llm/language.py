"""Language identification by the nearest of several centroids per language.

A text becomes a vector of the 3-byte sequences in its lower-cased letters, hashed
to a fixed number of dimensions, weighted by TF-IDF and scaled to length one. Each
language is described by a few centroids found by clustering, because its texts
form more than one group. A text takes the language of the centroid with the
largest cosine, and is rejected if it lies too far from all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.kept import release
from clickscope.llm.storage import send_small_batches
from clickscope.sources.tables import read_table

DIMENSION_BITS = 12
UNKNOWN = "und"
STRETCH = 1 << 20
#: Every byte that is not part of a letter becomes a space.
LETTERS_ONLY = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed 3-byte sequences of a whole text, taken stretch by stretch."""
    letters = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY).split()) + b" "
    counts = np.zeros(1 << DIMENSION_BITS, np.int64)
    for begin in range(0, len(letters) - 2, STRETCH):
        codes = np.frombuffer(letters[begin:begin + STRETCH + 2], np.uint8).astype(np.uint32)
        grams = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
        counts += np.bincount(grams * np.uint32(2654435761) >> np.uint32(32 - DIMENSION_BITS),
                              minlength=1 << DIMENSION_BITS)
    return counts


def sparse(counts: np.ndarray) -> bytes:
    """The places and the values of all counts that are not zero, as 32-bit integers."""
    places = np.flatnonzero(counts)
    return np.stack([places, counts[places]]).astype(np.int32).tobytes()


def dense(rows: Iterable[bytes], height: int) -> np.ndarray:
    """A matrix with one row for each result of ``sparse``."""
    matrix = np.zeros((height, 1 << DIMENSION_BITS), np.float32)
    for row, raw in zip(matrix, rows):
        places, values = np.frombuffer(raw, np.int32).reshape(2, -1)
        row[places] = values
    return matrix


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    languages: list[str]      # of each centroid
    centroids: np.ndarray     # one unit row each
    idf: np.ndarray
    least_cosine: float       # below it a text of many n-grams is rejected

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit_rows(np.log1p(counts) * self.idf)

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang_pred``, ``score`` and ``rejected`` for each text."""
        known = [bool(self.languages) and t is not None and any(map(str.isalpha, t)) for t in texts]
        found = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "rejected": True}, index=range(len(texts)))
        where = np.flatnonzero(known)
        for begin in range(0, len(where), 256):
            rows = where[begin:begin + 256]
            counts = np.stack([ngram_counts(texts[i]) for i in rows]).astype(np.float32)
            cosines = self.vectors(counts) @ self.centroids.T
            best = cosines.argmax(axis=1)
            score = np.clip(cosines[np.arange(len(rows)), best], 0, 1)
            # a short text shares few n-grams with any centroid, however typical it is
            seen = (counts > 0).sum(axis=1)
            expected = self.least_cosine * np.sqrt(np.minimum(1, seen / TYPICAL_NGRAMS))
            found.loc[rows, "lang_pred"] = np.array(self.languages, object)[best]
            found.loc[rows, "score"] = score.astype(float)
            found.loc[rows, "rejected"] = score < expected
        return found


#: Different n-grams from which on the cosine of a text no longer depends on its length.
TYPICAL_NGRAMS = 400


def cluster(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means, started from vectors that lie far from each other."""
    chosen = [0]
    while len(chosen) < min(clusters, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = unit_rows(np.stack([vectors[nearest == k].mean(axis=0) if (nearest == k).any() else centroids[k]
                                        for k in range(len(centroids))]))
    return centroids


def fit_languages(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  sample_docs: int = 3000, clusters: int = 4, tolerance: float = 0.5) -> LanguageModel:
    """Learn centroids from at most ``sample_docs`` labelled documents.

    The sample takes equally many documents of every language, in the order of a
    hash of their id. Null texts and null labels teach nothing. ``tolerance`` is the
    share of the cosine of a clearly typical text (the first percentile of the
    sample) that a text needs to be accepted.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    send_small_batches(labelled.sparkSession)
    languages = usable.select(lang_col).distinct().count()
    order = Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col)
    picked = (usable.select(id_col, lang_col)
              .withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= max(1, sample_docs // max(1, languages))).select(id_col).distinct())

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        release()
        return pd.Series([sparse(ngram_counts(t)) for t in texts])

    # At most sample_docs ids, or one per language, so the texts need no exchange.
    rows = (usable.join(F.broadcast(picked), id_col, "left_semi").select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                                                 counted(text_col).alias("counts")).toPandas()
            .sort_values(["lang", "id"]))
    if rows.empty:
        width = 1 << DIMENSION_BITS
        return LanguageModel([], np.zeros((0, width), np.float32), np.ones(width, np.float32), 0.0)
    vectors = dense(rows["counts"], len(rows))
    seen = np.count_nonzero(vectors, axis=1)
    idf = np.log((1 + len(rows)) / (1 + np.count_nonzero(vectors, axis=0))).astype(np.float32) + 1
    model = LanguageModel([], np.zeros((0, vectors.shape[1]), np.float32), idf, 0.0)
    # The matrix of the sample is large, so its counts are replaced by the vectors, a few rows at a time.
    for begin in range(0, len(vectors), 256):
        vectors[begin:begin + 256] = model.vectors(vectors[begin:begin + 256])
    names, centroids = [], []
    for lang, index in rows.reset_index(drop=True).groupby("lang").indices.items():
        own = cluster(vectors[index[0]:index[-1] + 1], clusters)   # the rows are sorted by language
        names += [lang] * len(own)
        centroids.append(own)
    model.languages, model.centroids = names, np.concatenate(centroids).astype(np.float32)
    long = seen >= TYPICAL_NGRAMS
    nearest = (vectors @ model.centroids.T).max(axis=1)[long] if long.any() else np.ones(1)
    model.least_cosine = float(np.quantile(nearest, 0.01) * tolerance)
    return model


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    A text that is null or has no letter is ``und`` with score 0, and rejected.
    """

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        release()
        for texts in batches:
            yield model.predict(texts.tolist())

    return predicted(text)


def held_out(id_col: str) -> Column:
    """Whether a document is kept for testing: a quarter of them, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from those not held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_languages(docs.where(~held_out("doc_id")))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"),
                       predicted_language(F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")
