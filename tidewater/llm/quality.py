"""Text quality by compression: a text is good if a dictionary built from good texts compresses it better than one built
from bad texts.

Two zstandard dictionaries are trained from pieces of a bounded sample of labelled texts. A text is compressed in consecutive
blocks, since what a dictionary saves is bounded and would vanish in the size of a long text. The difference between the two
compressed sizes of all blocks, over their sum, becomes a probability by a logistic curve fitted on whole sampled texts that
the dictionaries have not seen, weighted to the labels' true shares.

Null texts count as empty and get the score of a text that neither dictionary favours. With labels of only one kind,
every text gets that kind's share, 0 or 1; without any, 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidewater.llm.sampling import sample_by_id

DICTIONARY_BYTES = 64 << 10
LEVEL = 3
#: Texts are compressed in blocks of this size, the last one shorter.
BLOCK_BYTES = 2000


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or for very few texts the texts themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-DICTIONARY_BYTES:].rjust(8)


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad texts, and the curve from size difference to probability."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def differences(self, texts: list[str]) -> np.ndarray:
        compressors = []
        for data in (self.good, self.bad):
            known = zstandard.ZstdCompressionDict(data)
            known.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(dict_data=known, level=LEVEL, write_content_size=False,
                                                        write_dict_id=False))
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            as_bytes = (text or "").encode()
            blocks = [as_bytes[a:a + BLOCK_BYTES] for a in range(0, len(as_bytes), BLOCK_BYTES)]
            good, bad = (sum(len(c.compress(b)) for b in blocks) for c in compressors)
            out[i] = (bad - good) / (bad + good) if blocks else 0.0
        return out

    def scores(self, texts: list[str]) -> np.ndarray:
        x = self.differences(texts) if self.good else np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.clip(self.slope * x + self.offset, -500, 500)))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 2000, sample_chars: int = 2000) -> QualityModel:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, label: 1 for good, 0 for bad). At most ``sample_rows`` labelled ids of
    each kind are sampled, by the id's hash alone, and sent to the scans of ``docs``. For the dictionaries, a piece of
    ``sample_chars`` characters from anywhere in each text comes to the driver; for the curve, whole texts are compared where
    they are read, and only the differences come."""
    ids = labels.select(F.col("doc_id").alias("id"), "label").distinct()
    picked = sample_by_id(ids, sample_rows, by="label").withColumnRenamed("id", "doc_id")
    sampled = (docs.where("text is not null").join(F.broadcast(picked), "doc_id")
               .select("label", "text", F.xxhash64("doc_id").alias("order")))
    pieces = F.greatest(F.ceil(F.length("text") / sample_chars), F.lit(1))
    start = (F.pmod(F.xxhash64("order"), pieces) * sample_chars + 1).cast("int")
    rows = (sampled.select("label", F.substring("text", start, F.lit(sample_chars)).alias("text"), "order")
            .orderBy("order", "text").limit(2 * sample_rows).collect())
    share = labels.agg(F.avg("label")).first()[0]
    good, bad = ([r for r in rows if r.label == label] for label in (1, 0))
    if not good or not bad:
        return _one_kind(bool(good), bool(bad))
    (good_build, good_rest), (bad_build, bad_rest) = map(_split, (good, bad))
    model = QualityModel(*(_dictionary([r.text.encode() for r in build]) for build in (good_build, bad_build)))
    unseen = sampled.where(F.col("order").isin([r.order for r in good_rest + bad_rest]))
    compared = (_with_numbers(unseen, model.differences, "difference", "text").select("label", "difference", "order")
                .orderBy("order", "difference").limit(2 * sample_rows).collect())
    return _with_curve(model, *([r.difference for r in compared if r.label == label] for label in (1, 0)), share)


def fit_on_texts(good: list[str], bad: list[str], share: float) -> QualityModel:
    """Two thirds of the texts build the dictionaries, the rest the curve; ``share`` is the share of good texts."""
    if not good or not bad:
        return _one_kind(bool(good), bool(bad))
    (good_build, good_rest), (bad_build, bad_rest) = map(_split, (good, bad))
    model = QualityModel(*(_dictionary([t.encode() for t in build]) for build in (good_build, bad_build)))
    return _with_curve(model, model.differences(good_rest), model.differences(bad_rest), share)


def _one_kind(good: bool, bad: bool) -> QualityModel:
    """The model where texts of one kind or both are missing."""
    return QualityModel(b"", b"", offset=0.0 if good == bad else (500.0 if good else -500.0))


def _split(texts: list) -> tuple[list, list]:
    """What builds a dictionary and what is left for the curve; very few texts do both."""
    return [t for i, t in enumerate(texts) if i % 3 or len(texts) < 3], texts[::3]


def _with_curve(model: QualityModel, good: Sequence[float], bad: Sequence[float], share: float) -> QualityModel:
    """``model`` with the curve fitted on the differences of good and bad texts."""
    x = np.array([*good, *bad])
    y = np.array([1.0] * len(good) + [0.0] * len(bad))
    weight = np.where(y == 1, share / len(good), (1 - share) / len(bad))
    # Newton steps on the weighted log-likelihood, with a little shrinkage so that separable labels stay finite.
    scale = x.std() or 1.0
    features = np.column_stack([x / scale, np.ones(len(x))])
    coef = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ coef, -30, 30)))
        shrink = np.array([1e-3, 1e-6])
        gradient = features.T @ (weight * (y - p)) - shrink * coef
        curvature = (features * (weight * p * (1 - p))[:, None]).T @ features + np.diag(shrink)
        step = np.linalg.solve(curvature, gradient)
        coef += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return QualityModel(model.good, model.bad, float(coef[0] / scale), float(coef[1]))


def _with_numbers(docs: DataFrame, number: Callable[[list[str]], np.ndarray], name: str, text_col: str) -> DataFrame:
    """``docs`` with ``number`` of its texts as a DOUBLE column ``name``."""
    text_at = docs.columns.index(text_col)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = pa.array(number(batch.column(text_at).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, numbers], names=[*batch.schema.names, name])

    return docs.mapInArrow(stream, StructType([*docs.schema, StructField(name, DoubleType())]))


def with_quality(docs: DataFrame, model: QualityModel, name: str = "score", text_col: str = "text") -> DataFrame:
    """``docs`` with the probability that its texts are good as a DOUBLE column ``name``."""
    return _with_numbers(docs, model.scores, name, text_col)
