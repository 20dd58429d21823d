"""A small convolutional text classifier for toxic documents.

A word's vector is the sum of hashed rows of an embedding table: two for the
word and two for its beginning, so that inflected and compound forms share
what their stem says, and two words seldom share all rows.  Filters over one, two and three
neighbouring words are pooled by their maximum over the whole text and feed a
logistic output.  Training is plain numpy on a bounded sample.  A threshold
per language, told from the text's own function words and set on all labelled
documents, is subtracted from the output, so that 0.5 is the border everywhere.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.store import map_arrow, read_column, stored
from chatpulse.llm.words import ALPHANUMERIC, Words, hash_spans, portions, words_of

#: Training takes at most this many labelled documents, and so many words of them together.
LABELLED_DOCS = 12_000
LABELLED_WORDS = 6_000_000
#: Networks that are trained on parts of the sample to judge the rest of it.
TURNS = 4
#: Thresholds are set on outputs counted in steps of one part in so many.
STEPS = 1 << 10
ROWS, SIZE, WIDTHS, FILTERS = 1 << 17, 6, (1, 2, 3), 6
EPOCHS, BATCH, RATE = 3, 64, 0.05
BEGINNING_BYTES = 4
SLICE_WORDS = 1 << 16
#: Frequent function words that tell the language of a text.
FUNCTION_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "with"],
    "fr": ["le", "la", "les", "et", "des", "un", "une", "que", "pour"],
    "de": ["der", "die", "und", "das", "ist", "mit", "den", "von", "nicht"],
    "es": ["el", "los", "las", "y", "en", "por", "una", "del", "con"],
}


def split(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of a batch and, per word, the keys of the word and of its beginning."""
    words = words_of(texts, ALPHANUMERIC, lower=True)
    beginnings = hash_spans(words.data, words.start, np.minimum(words.end, words.start + BEGINNING_BYTES))
    return words, np.stack([words.hash, ~beginnings], axis=1)


def table_rows(keys: np.ndarray) -> np.ndarray:
    """The table's rows for each key: two per key, in the last dimension."""
    halves = np.concatenate([keys, keys >> np.uint64(32)], axis=-1)
    return (halves % np.uint64(ROWS)).astype(np.int64)


def language_numbers(first: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The language whose function words are most frequent per text; one number beyond them if none occurs."""
    counts = []
    for words in FUNCTION_WORDS.values():
        total = np.append(0, np.cumsum(np.isin(hashes, words_of(pa.array(words)).hash)))
        counts.append(total[first[1:]] - total[first[:-1]])
    counts = np.stack(counts)
    return np.where(counts.max(axis=0) > 0, counts.argmax(axis=0), len(FUNCTION_WORDS))


@dataclass
class TextFilters:
    """The network's parameters, and how texts pass through it."""

    table: np.ndarray = field(default_factory=lambda: np.random.default_rng(1).normal(0, 0.01, (ROWS, SIZE)).astype("f4"))
    filters: list[np.ndarray] = field(default_factory=lambda: [
        np.random.default_rng(w).normal(0, 0.1, (w, SIZE, FILTERS)).astype("f4") for w in WIDTHS])
    biases: np.ndarray = field(default_factory=lambda: np.zeros((len(WIDTHS), FILTERS), "f4"))
    output: np.ndarray = field(default_factory=lambda: np.full(len(WIDTHS) * FILTERS + 1, 0.3, "f4"))
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))

    def vectors(self, keys: np.ndarray) -> np.ndarray:
        rows = table_rows(keys)
        return sum(self.table[rows[..., i]] for i in range(rows.shape[-1]))

    def pooled(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's maximum over one text, and the word where it stands; beyond the text, words are zero."""
        best = np.full((len(WIDTHS), FILTERS), -np.inf, "f4")
        place = np.zeros((len(WIDTHS), FILTERS), dtype=np.int64)
        for at in range(0, max(len(keys), 1), SLICE_WORDS):
            x = self.vectors(keys[at:at + SLICE_WORDS + WIDTHS[-1] - 1])
            x = np.concatenate([x, np.zeros((WIDTHS[-1], SIZE), "f4")])
            for i, width in enumerate(WIDTHS):
                n = len(x) - width + 1
                z = sum(x[k:k + n] @ self.filters[i][k] for k in range(width))
                top = z.argmax(axis=0)
                value = z[top, np.arange(FILTERS)]
                better = value > best[i]
                best[i][better], place[i][better] = value[better], at + top[better]
        return best, place

    def logit(self, keys: np.ndarray) -> float:
        best, _ = self.pooled(keys)
        return float(np.maximum(best + self.biases, 0).ravel() @ self.output[:-1] + self.output[-1])


def _start(texts: list[np.ndarray], toxic: np.ndarray) -> TextFilters:
    """Begin from how much more often a word occurs in toxic texts, in the vectors' first place."""
    net = TextFilters()
    keys = [np.unique(t) for t in texts]
    words, owner = np.unique(np.concatenate(keys), return_inverse=True)
    n = np.bincount(owner)
    bad = np.bincount(owner, np.repeat(toxic, [len(k) for k in keys]))
    rate = toxic.mean()
    lift = np.clip(np.log((bad + 3 * rate) / (n + 3) / rate), 0, None) * (bad >= 3)
    for rows in table_rows(words[:, None]).T:
        np.maximum.at(net.table[:, 0], rows, (lift / 2).astype("f4"))
    for f in net.filters:
        f[:, 0, :] += 1 / len(f)
    net.biases -= 1.0
    net.output[-1] = -2.0
    return net


def train(texts: list[np.ndarray], toxic: np.ndarray) -> TextFilters:
    """Fit the network by Adagrad on the pooled positions."""
    usable = [i for i, t in enumerate(texts) if len(t)]
    texts, toxic = [texts[i] for i in usable], toxic[usable].astype(np.float64)
    if not 0 < toxic.sum() < len(toxic):
        return TextFilters()
    net, rng = _start(texts, toxic), np.random.default_rng(0)
    weight = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    seen = {"table": np.full(net.table.shape, 1e-2, "f4"), "output": np.full(net.output.shape, 1e-2),
            "biases": np.full(net.biases.shape, 1e-2), "filters": [np.full(f.shape, 1e-2) for f in net.filters]}

    def step(value: np.ndarray, past: np.ndarray, slope: np.ndarray, at: np.ndarray | slice = slice(None)) -> None:
        past[at] += slope ** 2
        value[at] -= RATE * slope / np.sqrt(past[at])

    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for chosen in np.array_split(order, max(1, len(order) // BATCH)):
            slopes = [np.zeros(f.shape) for f in net.filters]
            output, biases = np.zeros(net.output.shape), np.zeros(net.biases.shape)
            rows, row_slopes = [], []
            for i in chosen:
                best, place = net.pooled(texts[i])
                active = np.maximum(best + net.biases, 0)
                p = 1 / (1 + np.exp(-np.clip(active.ravel() @ net.output[:-1] + net.output[-1], -30, 30)))
                error = (p - toxic[i]) * weight[i] / len(chosen)
                output += error * np.append(active.ravel(), 1)
                back = error * net.output[:-1].reshape(active.shape) * (active > 0)
                biases += back
                for w, width in enumerate(WIDTHS):
                    for k in range(width):
                        inside = place[w] + k < len(texts[i])
                        words = texts[i][np.minimum(place[w] + k, len(texts[i]) - 1)]
                        slopes[w][k] += (net.vectors(words) * (back[w] * inside)[:, None]).T
                        for row in table_rows(words).T:
                            rows.append(row)
                            row_slopes.append((back[w] * inside)[:, None] * net.filters[w][k].T)
            touched, inverse = np.unique(np.concatenate(rows), return_inverse=True)
            summed = np.zeros((len(touched), SIZE))
            np.add.at(summed, inverse, np.concatenate(row_slopes))
            step(net.table, seen["table"], summed, touched)
            step(net.output, seen["output"], output)
            step(net.biases, seen["biases"], biases)
            for f, past, slope in zip(net.filters, seen["filters"], slopes):
                step(f, past, slope)
    return net


def _thresholds(counts: np.ndarray) -> np.ndarray:
    """Per language, the border of the best F1; languages with few toxic texts take the one of all.

    ``counts`` has rows of language, output in steps, texts, and toxic texts.
    """
    def border(of: np.ndarray) -> float:
        steps, where = np.unique(-of[:, 1], return_inverse=True)
        hits = np.cumsum(np.bincount(where, of[:, 3]))
        at = int(np.argmax(2 * hits / (np.cumsum(np.bincount(where, of[:, 2])) + hits[-1])))
        following = steps[at + 1] if at + 1 < len(steps) else steps[at] + 1
        return float(-(steps[at] + following) / 2 / STEPS)

    by_language = [counts[counts[:, 0] == n] for n in range(len(FUNCTION_WORDS) + 1)]
    return np.array([border(of if of[:, 3].sum() >= 20 else counts) for of in by_language])


def _sample(texts: DataFrame, labelled: DataFrame) -> DataFrame:
    """``(place, toxic, words)``: the documents to train on, with their words' keys.

    They are taken in the order of their ids' hashes while they stay within
    the bounds.  One that would use up a tenth of the words alone is left out.
    """
    first = labelled.orderBy("place").limit(LABELLED_DOCS)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            counts = words_of(batch.column("text"), ALPHANUMERIC).counts()
            yield pa.RecordBatch.from_arrays([batch.column("place"), pa.array(counts)], names=["place", "n"])

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found, keys = split(batch.column("text"))
            texts = pa.array([keys[a:b].tobytes() for a, b in zip(found.first[:-1], found.first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("toxic"), texts], names=["place", "toxic", "words"])

    places, total = [], 0
    for place, n in sorted(map(tuple, map_arrow(texts.join(F.broadcast(first), "id").select("place", "text"), sizes, "place long, n long").collect())):
        if n <= LABELLED_WORDS // 10 and total + n <= LABELLED_WORDS:
            places.append((place,))
            total += n
    chosen = first.join(F.broadcast(labelled.sparkSession.createDataFrame(places, "place long")), "place")
    return stored(map_arrow(texts.join(F.broadcast(chosen), "id").select("place", "toxic", "text"), words, "place long, toxic int, words binary"),
                  "toxicity-sample")


def _trained(sample: DataFrame) -> tuple[TextFilters, np.ndarray]:
    """The network, and per text of the sample: language, output in steps, one and label, from a network trained without it.

    Each network is trained in a task of its own, which reads the sample.
    """
    files = tuple(sample.inputFiles())

    def networks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn in (turn for batch in batches for turn in batch.column(0).to_pylist()):
            order = np.argsort(read_column(files, "place"), kind="stable")
            toxic = read_column(files, "toxic")[order].astype(int)
            texts = [np.frombuffer(words, dtype=np.uint64).reshape(-1, 2) for words in read_column(files, "words")[order]]
            out = np.arange(len(texts)) % TURNS == turn
            net = train([text for text, left in zip(texts, out) if not left], toxic[~out])
            if turn == TURNS:
                yield pa.record_batch([pa.array([None], pa.int64())] * 3 + [pa.array([pickle.dumps(net)])], ["language", "step", "toxic", "network"])
            for i in np.flatnonzero(out):
                found = (language_numbers(np.array([0, len(texts[i])]), texts[i][:, 0])[0],
                         round(np.clip(net.logit(texts[i]), -30, 30) * STEPS), toxic[i])
                yield pa.record_batch([pa.array([int(x)]) for x in found] + [pa.array([None], pa.binary())], ["language", "step", "toxic", "network"])

    turns = sample.sparkSession.range(0, TURNS + 1, 1, TURNS + 1)
    rows = map_arrow(turns, networks, "language long, step long, toxic long, network binary").collect()
    judged = sorted((r.language, r.step, 1, r.toxic) for r in rows if r.network is None)
    return pickle.loads(next(r.network for r in rows if r.network)), np.array(judged, dtype=np.int64).reshape(-1, 4)


def fit_and_score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[TextFilters, DataFrame]:
    """Train on a bounded sample of the documents that ``labels`` (``id_col``, ``toxic``) marks, and score all documents.

    Thresholds are set on all labelled documents, each judged by a network
    that didn't see it: the sample by turns, the others by the final one.
    Every text is read once for that, and only its output meets the labels.
    """
    labelled = (labels.where(F.col("toxic").isNotNull()).groupBy(F.col(id_col).cast("long").alias("id"))
                .agg(F.max("toxic").cast("int").alias("toxic")).withColumn("place", F.xxhash64("id")))
    sample = _sample(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), labelled)
    net, judged = _trained(sample)
    outputs = stored(_outputs(docs, net, id_col, text_col), "toxicity-outputs")
    step = F.round(F.greatest(F.lit(-30), F.least(F.lit(30), "output")) * STEPS).cast("long").alias("step")
    unseen = (outputs.join(labelled.join(F.broadcast(sample.select("place")), "place", "left_anti"), "id").groupBy("language", step)
              .agg(F.count("toxic"), F.sum("toxic")).collect())
    counts = np.concatenate([judged, np.array(unseen, dtype=np.int64).reshape(-1, 4)])
    if 0 < counts[:, 3].sum() < counts[:, 2].sum():
        net.thresholds[:] = _thresholds(counts)
    return net, _scores(outputs, net, id_col)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> TextFilters:
    """The network alone, to score other documents with."""
    return fit_and_score(docs, labels, id_col, text_col)[0]


def _outputs(docs: DataFrame, network: TextFilters, id_col: str, text_col: str) -> DataFrame:
    """``(id, language, output)``: what the network says of each whole text, before thresholds."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in portions(batches):
            words, keys = split(batch.column("text"))
            logits = np.array([net.logit(keys[a:b]) for a, b in zip(words.first[:-1], words.first[1:])])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(language_numbers(words.first, words.hash)), pa.array(logits)],
                                             names=["id", "language", "output"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_arrow(rows, judged, "id long, language long, output double")


def _scores(outputs: DataFrame, network: TextFilters, id_col: str) -> DataFrame:
    thresholds = F.array(*[F.lit(float(t)) for t in network.thresholds])
    beyond = F.col("output") - F.get(thresholds, F.col("language").cast("int"))
    return outputs.select(F.col("id").alias(id_col), (1 / (1 + F.exp(-beyond))).alias("score"))


def toxicity_scores(docs: DataFrame, network: TextFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` from 0 to 1 for every row, by its whole text alone.  Null texts count as empty."""
    return _scores(_outputs(docs, network, id_col, text_col), network, id_col)
