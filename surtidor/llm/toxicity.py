"""Toxicity scores of whole texts by a small convolutional network that learns from every labelled text.

The labelled texts are dealt into shards. In each round every shard trains its own copy of the
network, and the copies are averaged, so no task and no driver ever holds all texts. Words become slots of a hashed vocabulary, each with a learned vector. Filters over one, two
and three neighbouring words are max-pooled over the text and a logistic unit weighs them.
Thresholds are calibrated by the text's language, which is told from its function words, so a
score depends on nothing but the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surtidor.llm.storage import stored
from surtidor.llm.words import slices, text_buffer, word_codes

#: Labelled texts of a shard, on average, at most.
SHARD_TEXTS = 6000
#: Bits of the hashed vocabulary; the share of labelled texts that a word must be in to have a vector.
SLOT_BITS, LEAST_SHARE = 18, 0.0025
WIDTHS, FILTERS, SIZE = (1, 2, 3), 8, 8
BATCH, RATE, DECAY = 64, 0.01, 2e-3
#: Rounds, each with a pass over all shards or more, and batches at least for a small shard.
ROUNDS, LEAST_BATCHES = 5, 200
#: Thresholds are found on logits counted by steps of this size.
LOGIT_STEP = 0.001
#: Every ASCII character but letters parts words, so punctuation within or around a word doesn't hide it.
PARTING = bytes(x for x in range(128) if not chr(x).isalpha())
#: Frequent function words by which a text's language is told.
FUNCTION_WORDS = {
    "en": "the of and to in is that for with this",
    "de": "der die und das den nicht mit sich von dem",
    "fr": "le la les des et du une que dans pour",
    "es": "el los las de y que en una por con",
}


def slots(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


@dataclass
class Network:
    """``known`` maps slots to rows of ``vectors``, row 0 being all other words."""

    known: np.ndarray
    vectors: np.ndarray
    filters: list[np.ndarray]
    shifts: np.ndarray
    weights: np.ndarray
    bias: float
    thresholds: np.ndarray

    def responses(self) -> list[list[np.ndarray]]:
        """For each width and place in the filter, its answer to every known word."""
        return [[self.vectors @ part for part in filters] for filters in self.filters]


def convolved(words: np.ndarray, ends: np.ndarray, answers: list[list[np.ndarray]]) -> np.ndarray:
    """Filter outputs at every word; places after a text's end count as zero."""
    parts = []
    for places in answers:
        out = places[0][words]
        for k, place in enumerate(places[1:], 1):
            inside = np.flatnonzero(np.arange(len(words)) + k < ends)
            out[inside] += place[words[inside + k]]
        parts.append(out)
    return np.concatenate(parts, axis=1)


def pooled(words: np.ndarray, bounds: np.ndarray, answers: list[list[np.ndarray]], shifts: np.ndarray) -> np.ndarray:
    """Largest positive filter output of each text; 0 for texts without words."""
    counts = np.diff(bounds)
    out = np.zeros((len(counts), len(shifts)), np.float32)
    full = counts > 0
    if full.any():
        values = convolved(words, np.repeat(bounds[1:], counts), answers)
        out[full] = np.maximum(np.maximum.reduceat(values, bounds[:-1][full], axis=0) + shifts, 0)
    return out


def languages(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Index of the language whose function words a text has most; the last index if it has none."""
    found = np.zeros((len(bounds) - 1, len(FUNCTION_WORDS)), np.int64)
    for k, words in enumerate(FUNCTION_WORDS.values()):
        own = word_codes(*text_buffer(pa.array([words])), PARTING)[0]
        found[:, k] = np.diff(np.append(0, np.cumsum(np.isin(codes, own)))[bounds])
    return np.where(found.any(axis=1), found.argmax(axis=1), len(FUNCTION_WORDS))


def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as the slots of their words and the language they are in."""
    for part in slices(batches, "text"):
        codes, bounds = word_codes(*text_buffer(part.column("text")), PARTING)
        own = slots(codes)
        words = pa.array([own[a:b].tobytes() for a, b in pairwise(bounds)], pa.binary())
        spoken = pa.array(languages(codes, bounds).astype(np.int32))
        yield pa.RecordBatch.from_arrays([*(part.column(name) for name in ("shard", "place", "toxic", "held")), spoken, words], ["shard", "place", "toxic", "held", "spoken", "words"])


def packed(shard: pa.Table) -> pa.Table:
    """One row that holds all examples of a shard, in an order that doesn't depend on how they arrived."""
    shard = shard.sort_by([("place", "ascending"), ("words", "ascending"), ("toxic", "ascending")])
    words = shard.column("words").to_pylist()
    columns = {name: [shard.column(name).to_numpy().astype(np.int32).tobytes()] for name in ("toxic", "held", "spoken")}
    sizes = np.array([len(w) // 4 for w in words], np.int64)
    return pa.table({"shard": shard.column("shard")[:1], **columns, "sizes": [sizes.tobytes()], "words": pa.array([b"".join(words)], pa.binary())})


@dataclass
class Shard:
    """Examples ``i`` with the words ``words[bounds[i]:bounds[i + 1]]``, given as slots."""

    number: int
    toxic: np.ndarray
    held: np.ndarray
    spoken: np.ndarray
    bounds: np.ndarray
    words: np.ndarray


def shards_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for i in range(batch.num_rows):
            toxic, held, spoken, words = (np.frombuffer(batch.column(name)[i].as_buffer(), np.int32) for name in ("toxic", "held", "spoken", "words"))
            sizes = np.frombuffer(batch.column("sizes")[i].as_buffer(), np.int64)
            yield Shard(batch.column("shard")[i].as_py(), toxic, held > 0, spoken, np.append(0, np.cumsum(sizes)), words)


def slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of these shards each slot is."""
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for shard in shards_of(batches):
        for a, b in pairwise(shard.bounds):
            counts[np.unique(shard.words[a:b])] += 1
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts[found])], ["slot", "texts"])


def first_state(n_known: int, seed: int) -> dict[str, np.ndarray]:
    """Parameters before learning, with the moments that Adam keeps of their slopes and the steps taken."""
    rng = np.random.default_rng(seed)
    width = len(WIDTHS) * FILTERS
    state = {"vectors": rng.normal(0, 0.1, (n_known + 1, SIZE)), "shifts": np.zeros(width), "weights": rng.normal(0, 0.3, width), "bias": np.zeros(1)}
    state |= {f"filter{w}": rng.normal(0, 0.5 / np.sqrt(w), (w, SIZE, FILTERS)) for w in WIDTHS}
    state["vectors"][0] = 0
    moments = {f"{kind} of {k}": np.zeros_like(v) for kind in ("moment", "square") for k, v in state.items()}
    return {k: v.astype(np.float32) for k, v in (state | moments).items()} | {"steps": np.zeros(1)}


def slopes(state: dict[str, np.ndarray], texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the weighted log loss over a batch of texts, given as rows of the word vectors."""
    width = len(WIDTHS) * FILTERS
    answers = [[state["vectors"] @ part for part in state[f"filter{w}"]] for w in WIDTHS]
    top, near = np.zeros((len(texts), width), np.float32), np.zeros((len(texts), max(WIDTHS), width), np.int64)
    for i, text in enumerate(texts):
        if len(text):
            values = convolved(text, np.full(len(text), len(text)), answers)
            at = values.argmax(axis=0)
            top[i] = np.maximum(values[at, np.arange(width)] + state["shifts"], 0)
            places = at + np.arange(max(WIDTHS))[:, None]
            near[i] = np.where(places < len(text), text[np.minimum(places, len(text) - 1)], -1)
    error = weights * (1 / (1 + np.exp(-(top @ state["weights"] + state["bias"][0]))) - labels) / len(texts)
    back = error[:, None] * state["weights"] * (top > 0)
    slope = {"bias": error.sum(keepdims=True), "weights": error @ top, "shifts": back.sum(axis=0), "vectors": np.zeros_like(state["vectors"])}
    for k, w in enumerate(WIDTHS):
        own, parts = slice(k * FILTERS, (k + 1) * FILTERS), state[f"filter{w}"]
        slope[f"filter{w}"] = np.zeros_like(parts)
        for place in range(w):
            words = near[:, place, own]
            share = np.where(words >= 0, back[:, own], 0)  # places after a text's end count as zero
            slope[f"filter{w}"][place] = np.einsum("tfs,tf->sf", state["vectors"][words], share)
            np.add.at(slope["vectors"], words, share[:, :, None] * parts[place].T)
    slope["vectors"][0] = 0
    return slope


def learned(state: dict[str, np.ndarray], shard: Shard, known: np.ndarray, weights: np.ndarray, seed: list[int]) -> dict[str, np.ndarray]:
    """``state`` after a round of Adam on a shard's texts, those held for the thresholds left out."""
    rng, state = np.random.default_rng(seed), {k: v.copy() for k, v in state.items()}
    learn, words = np.flatnonzero(~shard.held), known[shard.words]
    batches = max(1, len(learn) // BATCH)
    for _ in range(max(1, LEAST_BATCHES // (ROUNDS * batches))):
        for batch in np.array_split(rng.permutation(learn), batches):
            texts = [words[shard.bounds[i] : shard.bounds[i + 1]] for i in batch]
            labels = shard.toxic[batch]
            state["steps"] += 1
            steps = state["steps"][0]
            for k, slope in slopes(state, texts, labels, weights[labels]).items():
                slope = slope + DECAY * state[k]
                state[f"moment of {k}"] = moment = 0.9 * state[f"moment of {k}"] + 0.1 * slope
                state[f"square of {k}"] = square = 0.999 * state[f"square of {k}"] + 0.001 * slope**2
                state[k] = state[k] - RATE * (moment / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.999**steps)) + 1e-8)
            state["vectors"][0] = 0
            state = {k: v if k == "steps" else v.astype(np.float32, copy=False) for k, v in state.items()}
    return state


def round_totals(batches: Iterator[pa.RecordBatch], model, number: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Sum of what these shards learned in a round, each weighing as its number of texts; the last value is that number."""
    state, known, weights = model.value
    total = 0
    for shard in shards_of(batches):
        n = np.count_nonzero(~shard.held)
        if n:
            own = learned(state, shard, known, weights, [seed, number, shard.number])
            total = total + n * np.concatenate([*(v.ravel().astype(np.float64) for v in own.values()), [1.0]])
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "total"])


def averaged(shards: DataFrame, state: dict[str, np.ndarray], known: np.ndarray, weights: np.ndarray, number: int, seed: int) -> dict[str, np.ndarray]:
    """One round: every shard learns from ``state`` on, and Spark adds up the results."""
    model = shards.sparkSession.sparkContext.broadcast((state, known, weights))
    totals = shards.mapInArrow(partial(round_totals, model=model, number=number, seed=seed), "place int, total double")
    rows = totals.groupBy("place").agg(F.sum("total").alias("total")).toArrow().sort_by("place")
    if not rows.num_rows:
        return state
    values = rows.column("total").to_numpy()
    ends = np.cumsum([v.size for v in state.values()])
    parts = np.split(values[:-1] / values[-1], ends[:-1])
    return {k: part.reshape(v.shape).astype(v.dtype) for (k, v), part in zip(state.items(), parts, strict=True)}


def held_logits(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """Logits, in steps, of the texts that the network didn't learn from."""
    network = model.value
    answers = network.responses()
    for shard in shards_of(batches):
        held, top = np.flatnonzero(shard.held), []
        for i in held:
            own = shard.bounds[i : i + 2]
            top.append(pooled(network.known[shard.words[own[0] : own[1]]], own - own[0], answers, network.shifts))
        if top:
            steps = np.floor((np.concatenate(top) @ network.weights + network.bias) / LOGIT_STEP).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(shard.spoken[held]), pa.array(steps), pa.array(shard.toxic[held])], ["spoken", "step", "toxic"])


def best_threshold(counts: np.ndarray, usual: float, least: int = 20) -> float:
    """The logit with the fewest errors, those on the rarer label weighing more; ``usual`` where either label is rare.

    ``counts`` has a row (step, texts that aren't toxic, toxic texts) for each step with texts; a step can come twice.
    """
    steps, at = np.unique(counts[:, 0], return_inverse=True)
    clean, toxic = (np.bincount(at, counts[:, k], len(steps)) for k in (1, 2))
    if min(toxic.sum(), clean.sum()) < least:
        return usual
    missed, wronged = np.append(0, np.cumsum(toxic)), np.append(np.cumsum(clean[::-1])[::-1], 0)
    wrong = missed * np.sqrt(clean.sum() / toxic.sum()) + wronged
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    cut = int(np.clip(best[len(best) // 2], min(1, len(steps) - 1), len(steps) - 1))
    return float(steps[cut - 1] + steps[cut] + 1) / 2 * LOGIT_STEP


def scored(batches: Iterator[pa.RecordBatch], network) -> Iterator[pa.RecordBatch]:
    answers = network.value.responses()
    for part in slices(batches, "text"):
        codes, bounds = word_codes(*text_buffer(part.column("text")), PARTING)
        top = pooled(network.value.known[slots(codes)], bounds, answers, network.value.shifts)
        logits = top @ network.value.weights + network.value.bias - network.value.thresholds[languages(codes, bounds)]
        scores = 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -50, 50)))
        columns = [c for name, c in zip(part.schema.names, part.columns, strict=True) if name != "toxicity"]
        names = [name for name in part.schema.names if name != "toxicity"]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(scores)], [*names, "toxicity"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, seed: int = 7) -> Network:
    """Learn from ``labels(doc_id, toxic)`` and the texts of ``docs``, all that have a label.

    A fifth of them, told by a hash of the id, sets the thresholds. Labels that are null or whose
    document is missing don't count; without any label, every text scores one half.
    """
    labels = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    labels = stored(labels)  # Spark then knows how small they are, and shuffles no texts to meet few labels
    n, n_toxic = docs.select("doc_id").join(labels, "doc_id").agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    n_shards = max(1, -(-n // SHARD_TEXTS))
    place = F.xxhash64("doc_id")
    texts = docs.select("doc_id", "text").join(labels, "doc_id")
    texts = texts.select(F.pmod(F.xxhash64(place), F.lit(n_shards)).cast("int").alias("shard"), place.alias("place"), "toxic", (F.pmod(place, F.lit(5)) == 0).alias("held"), "text")
    dealt = texts.mapInArrow(examples, "shard int, place long, toxic int, held boolean, spoken int, words binary").repartition(n_shards, "shard")
    shards = stored(dealt.groupBy("shard").applyInArrow(packed, "shard int, toxic binary, held binary, spoken binary, sizes binary, words binary"))

    often = shards.mapInArrow(slot_counts, "slot int, texts long").groupBy("slot").agg(F.sum("texts").alias("texts"))
    often = often.filter(F.col("texts") >= max(3, LEAST_SHARE * n)).select("slot").toArrow().sort_by("slot").column("slot").to_numpy()
    known = np.zeros(1 << SLOT_BITS, np.int32)
    known[often] = np.arange(1, len(often) + 1)
    # errors on the rarer label weigh more, as they do for the thresholds
    weights = np.array([1, np.sqrt((n - n_toxic) / n_toxic) if 0 < n_toxic < n else 1], np.float32)
    weights *= n / max(1, (n - n_toxic) * weights[0] + n_toxic * weights[1])
    state = first_state(len(often), seed)
    if not n:
        state["weights"][:] = 0
    for number in range(ROUNDS if n else 0):
        state = averaged(shards, state, known, weights, number, seed)

    network = Network(known, state["vectors"], [state[f"filter{w}"] for w in WIDTHS], state["shifts"], state["weights"], float(state["bias"][0]), np.zeros(len(FUNCTION_WORDS) + 1))
    logits = shards.mapInArrow(partial(held_logits, model=docs.sparkSession.sparkContext.broadcast(network)), "spoken int, step long, toxic int")
    rows = logits.groupBy("spoken", "step").agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    spoken, *counts = (rows.column(name).to_numpy() for name in ("spoken", "step", "clean", "toxic"))
    counts = np.stack(counts, axis=1)
    everyone = best_threshold(counts, 0.0, least=3)
    thresholds = np.array([best_threshold(counts[spoken == k], everyone) for k in range(len(network.thresholds))])
    return replace(network, thresholds=thresholds)


def with_toxicity(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, higher for texts that are likelier toxic.

    One half is the calibrated threshold. Null and empty texts score as texts without words.
    All other columns stay; one named ``toxicity`` is replaced.
    """
    fields = [f for f in docs.schema if f.name != "toxicity"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    model = docs.sparkSession.sparkContext.broadcast(network)
    return docs.mapInArrow(partial(scored, network=model), f"{schema}, toxicity double")
