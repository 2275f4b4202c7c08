"""Toxicity of documents by a chain of linear classifiers.

Categories are predicted one after the other. Each model sees the words of a passage and what the
models before it say about it, so that related categories support each other. For training, those
earlier probabilities come from models that have not seen the passage (out of fold), or later models
would learn to trust them too much.

A document is judged by its passages of ``_WORDS`` words: toxic words in a part of a long text count
as much as in a short one. The whole text is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.llm.hashing import Hashes
from tripgraph.llm.tokens import by_size

_WORDS = 150
_STEM = 5  # first bytes of a longer word, a feature beside the word itself
_FEATURES = 1 << 18
_FOLDS = 3
_STEPS = 25
_CHANCE = 20  # a likelihood ratio that one word in 100,000 reaches by chance

#: Words that tell the kind of a toxic passage, for labels that only say that a document is toxic.
KINDS = {
    "insult": "bastard cretin dumb fool idiot imbecile jerk moron retard stupid",
    "contempt": "clown failure loser nobody pathetic useless worthless",
    "disgust": "disgusting filth garbage pig rat scum trash vermin vile",
    "threat": "beat burn die hang hurt kill shoot stab",
}

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def _word_features(words: str) -> np.ndarray:
    text = np.frombuffer(words.encode(), dtype=np.uint8)
    gaps = np.flatnonzero(text == ord(" "))
    found = Hashes(text).at(np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(text)])))
    return (found % np.uint64(_FEATURES)).astype(np.int64)


@dataclass
class Passages:
    """Features of passages: ``feature[begin[i]:begin[i + 1]]`` are those of passage ``i``."""

    feature: np.ndarray
    begin: np.ndarray
    owner: np.ndarray  # the text that a passage is from

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each passage's features."""
        sums = np.concatenate(([0.0], np.cumsum(weights[self.feature], dtype=np.float64)))
        return sums[self.begin[1:]] - sums[self.begin[:-1]]


def passages(texts: list[str | None], only: np.ndarray | None = None) -> Passages:
    """Distinct words and stems of each passage, or those that ``only`` marks. Every text has at least
    one passage, though it may be empty."""
    raw = [b" " + (t or "").lower().encode() + b" " for t in texts]
    text = np.frombuffer(b"".join(raw), dtype=np.uint8)
    letter = _LETTER[text]
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sizes = np.array([len(r) for r in raw], dtype=np.int64)
    words = np.diff(np.searchsorted(starts, np.concatenate(([0], np.cumsum(sizes)))))
    count = np.maximum(1, (words + _WORDS // 2) // _WORDS)  # a short rest belongs to the last passage
    number = np.arange(len(starts)) - np.repeat(np.cumsum(words) - words, words)
    passage = np.minimum(number // _WORDS, np.repeat(count - 1, words)) + np.repeat(np.cumsum(count) - count, words)
    hashes = Hashes(text)
    long = ends - starts > _STEM
    feature = np.concatenate((hashes.at(starts, ends), ~hashes.at(starts[long], starts[long] + _STEM)))
    feature = (feature % np.uint64(_FEATURES)).astype(np.int64)
    passage = np.concatenate((passage, passage[long]))
    if only is not None:
        wanted = only[feature]
        feature, passage = feature[wanted], passage[wanted]
    keys = np.unique(passage * _FEATURES + feature)
    begin = np.searchsorted(keys, np.arange(count.sum() + 1) * _FEATURES)
    return Passages(keys % _FEATURES, begin, np.repeat(np.arange(len(texts)), count))


@dataclass
class Link:
    """One model of the chain: weights of features, and of the categories before it."""

    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def predict(self, rows: Passages, before: np.ndarray) -> np.ndarray:
        score = rows.total(self.weights) + before @ self.earlier + self.bias
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _evidence(rows: Passages, label: np.ndarray, use: np.ndarray) -> np.ndarray:
    """Log odds of each feature for the label; zero where the difference could well be chance."""
    of_feature = np.repeat(np.where(use, np.where(label, 1, 0), 2), np.diff(rows.begin))
    inside = np.bincount(rows.feature[of_feature == 1], minlength=_FEATURES)
    outside = np.bincount(rows.feature[of_feature == 0], minlength=_FEATURES)
    yes, no = (use & label).sum(), (use & ~label).sum()
    odds = np.log((inside + 0.5) / (yes + 1)) - np.log((outside + 0.5) / (no + 1))
    both = np.maximum(inside + outside, 1)
    expected = both * yes / (yes + no)
    # Twice the log likelihood ratio of the feature's counts against the label's share.
    ratio = 2 * (inside * np.log(np.maximum(inside, 1) / expected)
                 + outside * np.log(np.maximum(outside, 1) / (both - expected)))
    return np.where(ratio > _CHANCE, odds, 0.0)


def _fit_link(rows: Passages, before: np.ndarray, label: np.ndarray, use: np.ndarray) -> Link:
    """Logistic regression on the evidence of the words and the earlier categories' probabilities, on
    the passages that ``use`` marks, by Newton steps with a small penalty."""
    if not (use & label).any() or not (use & ~label).any():
        return Link(np.zeros(_FEATURES), np.zeros(before.shape[1]), 12.0 if (use & label).any() else -12.0)
    weights = _evidence(rows, label, use)
    inputs = np.column_stack((rows.total(weights), before, np.ones(len(label))))[use]
    truth, factors = label[use], np.zeros(inputs.shape[1])
    penalty = np.diag([*[1.0] * (inputs.shape[1] - 1), 1e-3])
    for _ in range(_STEPS):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ factors, -30, 30)))
        slope = inputs.T @ (chance - truth) + penalty @ factors
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty
        step = np.linalg.solve(bend, slope)
        factors -= step / max(1.0, np.abs(step).max())
    return Link(weights * factors[0], factors[1:-1], float(factors[-1]))


@dataclass
class Chain:
    """Models of ``categories`` in their order; the last is the one that decides."""

    categories: list[str]
    links: list[Link]
    threshold: float

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """Highest probability of each category in any passage of each text."""
        rows = passages(texts, np.any([link.weights != 0 for link in self.links], axis=0))
        found = np.zeros((len(rows.owner), len(self.links)))
        for k, link in enumerate(self.links):
            found[:, k] = link.predict(rows, found[:, :k])
        return np.maximum.reduceat(found, np.flatnonzero(np.diff(rows.owner, prepend=-1))) if len(texts) else found


def _all_passages(texts: list[str | None], at_once: int = 200) -> Passages:
    parts = [passages(texts[at:at + at_once]) for at in range(0, max(1, len(texts)), at_once)]
    ends = np.cumsum([0, *(len(p.feature) for p in parts)])
    return Passages(np.concatenate([p.feature for p in parts]),
                    np.concatenate([[0], *(p.begin[1:] + end for p, end in zip(parts, ends))]),
                    np.concatenate([p.owner + i * at_once for i, p in enumerate(parts)]))


def fit_chain(texts: list[str | None], toxic: list[bool], share: float | None = None,
              kinds: dict[str, str] = KINDS) -> Chain:
    """Train a chain on labelled texts: the ``kinds``, then ``toxic``. ``share`` is the part of toxic
    documents where the chain will be used, if the texts have another.

    A passage is of a kind if its document is toxic and it has one of the kind's words. The threshold
    is the one that separates the documents best by probabilities out of fold.
    """
    rows = _all_passages(texts)
    truth = np.array(toxic, dtype=bool)
    of_passage = truth[rows.owner]
    labels = []
    for words in kinds.values():
        marked = np.zeros(_FEATURES)
        marked[_word_features(words)] = 1
        labels.append(of_passage & (rows.total(marked) > 0))
    labels.append(of_passage)
    fold = rows.owner % _FOLDS  # all passages of a document are in one fold
    unseen = np.zeros((len(rows.owner), len(labels)))
    links = []
    for k, label in enumerate(labels):
        for part in range(_FOLDS):
            link = _fit_link(rows, unseen[:, :k], label, fold != part)
            unseen[fold == part, k] = link.predict(rows, unseen[:, :k])[fold == part]
        links.append(_fit_link(rows, unseen[:, :k], label, np.ones(len(fold), dtype=bool)))
    score = np.zeros(len(texts))
    np.maximum.at(score, rows.owner, unseen[:, -1])
    return Chain([*kinds, "toxic"], links, _best_threshold(score, truth, share or float(truth.mean())))


def _best_threshold(score: np.ndarray, truth: np.ndarray, share: float) -> float:
    """Middle of the gap in ``score`` at which the harmonic mean of precision and recall is highest
    where a ``share`` of all documents is toxic."""
    if not truth.any() or truth.all():
        return 0.5
    order = np.argsort(-score, kind="stable")
    hits = np.cumsum(truth[order]) / truth.sum()
    wrong = np.cumsum(~truth[order]) / (~truth).sum() * (1 - share) / share
    quality = 2 * hits / (hits + wrong + 1)
    quality[:-1][score[order][:-1] == score[order][1:]] = 0
    best = int(np.argmax(quality))
    return float(score[order][best:best + 2].mean())


def sample_labelled(docs: DataFrame, labels: DataFrame, most: int = 4000, identity: str = "doc_id",
                    text: str = "text", toxic: str = "toxic") -> tuple[list[str | None], list[bool], float]:
    """Arguments of ``fit_chain``: texts and labels of at most ``most`` documents, half of them toxic if there are as many,
    and the toxic share of all labels.

    Documents are chosen by a hash of their identity, so the choice is the same in every run. Only the
    chosen rows, a bounded number, are sent to the tasks and back.
    """
    known = labels.filter(F.col(toxic).isNotNull() & F.col(identity).isNotNull()).select(
        F.col(identity).alias("_id"), (F.col(toxic) > 0).alias("_toxic")).dropDuplicates(["_id"])
    chosen = [known.filter(kind).orderBy(F.xxhash64("_id"), "_id").limit(most // 2) for kind in ("_toxic", "not _toxic")]
    rows = docs.select(F.col(identity).alias("_id"), F.col(text).alias("_text")).join(
        F.broadcast(chosen[0].unionByName(chosen[1])), "_id").select("_id", "_text", "_toxic").toArrow().sort_by("_id")
    share = known.agg(F.avg(F.col("_toxic").cast("double"))).first()[0]
    return rows.column("_text").to_pylist(), rows.column("_toxic").to_pylist(), share or 0.0


def drop_toxic(docs: DataFrame, chain: Chain, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the chain doesn't find toxic, with their own columns."""
    packed = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text).alias("_of"))
    return score_documents(packed, chain, "_of", ["_row"]).filter("not toxic").select("_row.*")


def score_documents(docs: DataFrame, chain: Chain, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) of each row, ``<category>_score`` for each category, and the
    decision ``toxic``. A null or empty text is not toxic. Clashing columns of ``docs`` are replaced."""
    added = [*(f"{c}_score" for c in chain.categories), "toxic"]
    keep = [c for c in keep or docs.columns if c not in added]
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema),
                        *(f"{c} double" for c in added[:-1]), "toxic boolean"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for batch in by_size(whole, "_text"):
                texts = batch.column("_text").to_pylist()
                found = model.predict(texts)
                verdict = (found[:, -1] > model.threshold) & np.array([bool(t) for t in texts])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in keep), *(pa.array(column) for column in found.T), pa.array(verdict)],
                    names=[*keep, *added])

    return docs.select(*keep, docs[text].alias("_text")).mapInArrow(rows, schema)
