"""Phrases of two to four words that stand together more often than their parts would suggest.

Counts of phrases are weighted acyclic automata: a path spells a phrase, and the weight where it ends counts
it. A slice of the corpus builds one from its sorted phrases, length by length. The automata are cut into ranges of
their first two words; those of a range are united, weights summed, and rare phrases pruned. To look up the counts
of a phrase's parts, each part is sent to the automaton of its range.

A frequent phrase has frequent words and pairs. Two bit tables of fixed size say which words and pairs
may be frequent, so that most rare phrases are never counted. They change the cost only, not the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surtidor.llm.storage import stored
from surtidor.llm.words import marked, mixed, slices, spans, text_buffer, word_codes

BREAKS = b".,;:!?\n\v\f\r"
#: Least occurrences of a phrase, and the share of them, in percent, in a longer phrase that makes it part of that.
LEAST, COVERED = 30, 80
#: Phrases returned for each language.
BEST = 2000
SLICE = 8 << 20
#: Bits in each table of words or pairs that may be frequent (16 MB at any corpus size).
TABLE_BITS = 27
#: Bits of a key that travel with its count. Keys that agree in all of them are counted as one, which only lets more phrases through.
KEY_BITS = 40
#: Words of the corpus for each range of automata, on average.
RANGE_WORDS = 4_000_000

AUTOMATON = "first array<long>, second array<long>, n2 array<long>, parent3 array<long>, third array<long>, n3 array<long>, parent4 array<long>, fourth array<long>, n4 array<long>"
LEVELS = [column.split()[0] for column in AUTOMATON.split(", ")]


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Slices of bounded size, each with texts of one language."""
    for part in slices(batches, "text", SLICE):
        langs = part.column("lang").dictionary_encode()
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            yield lang, part.filter(pa.array(langs.indices.to_numpy() == k))


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words, and whether each is followed by the next in the same piece of text."""
    data, offsets = text_buffer(texts)
    codes, bounds = word_codes(data, offsets, separators=BREAKS + b" \t")
    starts, _ = spans(data, offsets, BREAKS + b" \t")
    pieces = np.searchsorted(np.flatnonzero(marked(BREAKS)[data]), starts)
    follows = np.append(pieces[1:] == pieces[:-1], False)[: len(codes)]
    ends = bounds[1:][np.diff(bounds) > 0]
    follows[ends - 1] = False
    return codes, follows


def table_keys(lang: str, codes: np.ndarray, others: np.ndarray | None = None) -> np.ndarray:
    """Keys of a language's words, or pairs of words, in the bit tables."""
    seed = np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), np.uint64)
    keys = mixed(codes + seed)
    return keys if others is None else mixed(keys + others)


def shortened(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - KEY_BITS)).astype(np.int64)


def may_be_frequent(table, keys: np.ndarray) -> np.ndarray:
    slots = keys >> np.uint64(64 - TABLE_BITS)
    return (table.value[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0


def counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, part in by_language(batches):
        codes, n = np.unique(words_of(part.column("text"))[0], return_counts=True)
        keys = pa.array([shortened(table_keys(lang, codes))], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([int(n.sum())]), keys, pa.array([n], pa.list_(pa.int64()))], ["lang", "words", "keys", "counts"])


def counted_pairs(batches: Iterator[pa.RecordBatch], words) -> Iterator[pa.RecordBatch]:
    for lang, part in by_language(batches):
        codes, follows = words_of(part.column("text"))
        often = may_be_frequent(words, table_keys(lang, codes))
        first = np.flatnonzero(follows[:-1] & often[:-1] & often[1:])
        keys, n = np.unique(table_keys(lang, codes[first], codes[first + 1]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(shortened(keys)), pa.array(n)], ["key", "n"])


def frequent(counts: DataFrame, least: int) -> np.ndarray:
    """A bit table of the keys that are counted at least ``least`` times in ``counts(key, n)``."""
    slots = counts.groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select(F.expr(f"shiftright(key, {KEY_BITS - TABLE_BITS}) + 1").alias("slot"))
    parts = slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toArrow()
    table = np.zeros((1 << (TABLE_BITS - 15), 1 << 12), np.uint8)
    for part, bits in zip(parts.column("part").to_pylist(), parts.column("bits").to_pylist(), strict=True):
        table[part - 1] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def range_of(first: np.ndarray, second: np.ndarray, ranges: int) -> np.ndarray:
    """The range of phrases with these first words; ``second`` is 0 for single words."""
    return ((mixed(first + mixed(second)) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def numbered(parents: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct pair of state and label stands first, and the number of each pair among them."""
    _, first, number = np.unique(mixed(labels + mixed(parents.astype(np.uint64))), return_index=True, return_inverse=True)
    return first, number


def lists(levels: list[np.ndarray]) -> list[pa.Array]:
    return [pa.array([level.view(np.int64) if level.dtype == np.uint64 else level], pa.list_(pa.int64())) for level in levels]


def slice_automata(batches: Iterator[pa.RecordBatch], words, pairs) -> Iterator[pa.RecordBatch]:
    """The automata of each slice, one for each range that its phrases fall in."""
    for lang, part in by_language(batches):
        ranges = part.column("ranges")[0].as_py()
        codes, follows = words_of(part.column("text"))
        single = np.flatnonzero(may_be_frequent(words, table_keys(lang, codes)))
        pair = single[follows[single]]
        pair = pair[may_be_frequent(pairs, table_keys(lang, codes[pair], codes[pair + 1]))]
        starts = np.zeros(len(codes) + 3, bool)
        starts[pair] = True
        # states after two words (or one alone), three and four; each phrase extends the state of the one before
        place = np.concatenate([single, pair])
        second = np.concatenate([np.zeros(len(single), np.uint64), codes[pair + 1]])
        head, state = numbered(codes[place], second)
        first, second = codes[place][head], second[head]
        home = range_of(first, second, ranges)
        order = np.argsort(home, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        state = rank[state]
        levels = [first[order], second[order], np.bincount(state, minlength=len(order))]
        homes, cuts = [home[order]], []
        place, state = pair, state[len(single) :]
        for step in (2, 3):
            on = starts[place + step - 1]
            place, parents = place[on], state[on]
            head, number = numbered(parents, codes[place + step])
            order = np.argsort(parents[head], kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            state = rank[number]
            levels += [parents[head][order], codes[place + step][head][order], np.bincount(state, minlength=len(order))]
            homes.append(homes[-1][levels[-3]])
        present = np.unique(homes[0])
        cuts = [(np.searchsorted(h, present), np.searchsorted(h, present, side="right")) for h in homes]
        for k, home in enumerate(present.tolist()):
            own = [level[cuts[i // 3][0][k] : cuts[i // 3][1][k]] for i, level in enumerate(levels)]
            own[3], own[6] = own[3] - cuts[0][0][k], own[6] - cuts[1][0][k]
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([home], pa.int64()), *lists(own)], ["lang", "range", *LEVELS])


def united(automata: pa.Table, least: int) -> pa.Table:
    """One automaton with the summed weights of all, without phrases rarer than ``least``."""
    flat, sizes = {}, {}
    for name in LEVELS:
        column = automata.column(name).combine_chunks()
        flat[name], sizes[name] = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
    out, state = [], None
    for parent, label, n in (LEVELS[:3], LEVELS[3:6], LEVELS[6:]):
        parents, labels, weights = flat[parent].view(np.uint64), flat[label].view(np.uint64), flat[n]
        if state is not None:
            begins = np.cumsum(above) - above
            parents = state[flat[parent] + np.repeat(begins, sizes[parent])]
            kept = np.flatnonzero(parents >= 0)  # what follows a rare phrase is rare
        else:
            kept = np.arange(len(labels))
        first, number = numbered(parents[kept], labels[kept])
        total = np.bincount(number, weights[kept], len(first)).astype(np.int64)
        often = total >= least
        place = np.where(often, np.cumsum(often) - 1, -1)
        state, above = np.full(len(labels), -1), sizes[label]
        state[kept] = place[number]
        out += [parents[kept][first][often], labels[kept][first][often], total[often]]
    return pa.table([automata.column("lang")[:1].combine_chunks(), automata.column("range")[:1].combine_chunks(), *lists(out)], ["lang", "range", *LEVELS])


def phrases_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All phrases of two words or more of the automata, with their counts."""
    for batch in batches:
        for i in range(batch.num_rows):
            first, second, n2, parent3, third, n3, parent4, fourth, n4 = (batch.column(name)[i].values.to_numpy() for name in LEVELS)
            pair = np.flatnonzero(second)
            above = parent3[parent4]
            none = np.zeros(len(pair) + len(third), np.int64)
            columns = [
                np.concatenate([first[pair], first[parent3], first[above]]),
                np.concatenate([second[pair], second[parent3], second[above]]),
                np.concatenate([none[: len(pair)], third, third[parent4]]),
                np.concatenate([none, fourth]),
                np.concatenate([n2[pair], n3, n4]),
            ]
            lang = pa.array([batch.column("lang")[i].as_py()] * len(columns[0]), pa.string())
            yield pa.RecordBatch.from_arrays([lang, *map(pa.array, columns)], ["lang", "w1", "w2", "w3", "w4", "a"])


def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of phrases with the range whose automaton counts them."""
    for batch in batches:
        first, second, ranges = (batch.column(name).to_numpy() for name in ("p1", "p2", "ranges"))
        home = range_of(first.view(np.uint64), second.view(np.uint64), ranges.astype(np.uint64))
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in batch.schema.names if n != "ranges"), pa.array(home)], [*(n for n in batch.schema.names if n != "ranges"), "range"])


def looked_up(automaton: pa.Table, parts: pa.Table) -> pa.Table:
    """``parts`` with the weight that the automaton gives each."""
    names = ["lang", "p1", "p2", "p3", "p4"]
    if not parts.num_rows:
        return pa.table([*(parts.column(n) for n in names), pa.array([], pa.int64())], [*names, "n"])
    levels = [automaton.column(name)[0].values.to_numpy() for name in LEVELS]
    asked = [parts.column(n).to_numpy().view(np.uint64) for n in names[1:]]
    state, weights = asked[0], np.zeros(parts.num_rows, np.int64)
    for k in range(3):
        parents, labels, n = levels[3 * k : 3 * k + 3]
        keys = mixed(labels.view(np.uint64) + mixed(parents.view(np.uint64)))
        order = np.argsort(keys)
        on = np.flatnonzero(asked[k + 1]) if k else np.arange(len(state))
        if len(on):
            found = order[np.searchsorted(keys[order], mixed(asked[k + 1][on] + mixed(state[on].astype(np.uint64))))]
            weights[on] = n[found]
            state = state.astype(np.uint64)
            state[on] = found
    return pa.table([*(parts.column(n) for n in names), pa.array(weights)], [*names, "n"])


def spelt_words(batches: Iterator[pa.RecordBatch], needed) -> Iterator[pa.RecordBatch]:
    """Distinct words of each slice that may be needed, in lower case, with their codes."""
    for lang, part in by_language(batches):
        data, offsets = text_buffer(part.column("text"))
        codes, _ = word_codes(data, offsets, separators=BREAKS + b" \t")
        starts, ends = spans(data, offsets, BREAKS + b" \t")
        codes, first = np.unique(codes, return_index=True)
        on = may_be_frequent(needed, table_keys(lang, codes))
        words = [data[a:b].tobytes().lower() for a, b in zip(starts[first[on]], ends[first[on]], strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(codes[on].view(np.int64)), pa.array(words, pa.binary()).cast(pa.string())], ["lang", "code", "word"])


def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [table_keys(lang, np.array([code], np.int64).view(np.uint64))[0] for lang, code in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(shortened(np.array(keys, np.uint64))), pa.array(np.ones(len(keys), np.int64))], ["key", "n"])


def collocations(docs: DataFrame, least: int = LEAST, covered: int = COVERED, best: int = BEST) -> DataFrame:
    """The best phrases of each language in ``docs(text, lang)``: ``lang, rank, phrase, a, l, r, n, score``.

    A-Z count as a-z. Texts are cut at punctuation and line ends, phrases don't reach across. A phrase with ``a``
    occurrences, ``least`` or more, is cut in two where that scores lowest, ``floor(2000000 * a / (l + r))`` with the
    counts of both parts. A phrase goes if a longer one holds it in ``covered`` percent of its occurrences or more. ``n``
    counts all words of the language. Null and empty texts have no words; null languages are ``und``. Repeated rows
    count repeatedly; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("text").cast("string"), F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = stored(docs.mapInArrow(counted_words, "lang string, words long, keys array<long>, counts array<long>"))
    totals = stored(counts.groupBy("lang").agg(F.sum("words").alias("total")).withColumn("ranges", F.ceil(F.col("total") / RANGE_WORDS) + 1))
    words = spark.sparkContext.broadcast(frequent(counts.select(F.inline(F.arrays_zip("keys", "counts"))).toDF("key", "n"), least))
    pairs = spark.sparkContext.broadcast(frequent(docs.mapInArrow(partial(counted_pairs, words=words), "key long, n long"), least))

    parts = docs.join(totals, "lang").select("text", "lang", "ranges").mapInArrow(partial(slice_automata, words=words, pairs=pairs), f"lang string, range long, {AUTOMATON}")

    def union(table: pa.Table) -> pa.Table:
        return united(table, least)

    automata = stored(parts.groupBy("lang", "range").applyInArrow(union, f"lang string, range long, {AUTOMATON}"))
    phrase = ["lang", "w1", "w2", "w3", "w4"]
    found = stored(automata.mapInArrow(phrases_of, "lang string, w1 long, w2 long, w3 long, w4 long, a long").withColumn("size", F.expr("2 + int(w3 <> 0) + int(w4 <> 0)")))

    words_in = F.slice(F.array("w1", "w2", "w3", "w4"), 1, F.col("size"))
    part = [F.coalesce(F.get("part", F.lit(i)), F.lit(0)).cast("long").alias(f"p{i + 1}") for i in range(4)]
    cuts = found.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    sides = cuts.select(*phrase, "a", "k", F.posexplode(F.array(F.slice(words_in, 1, F.col("k")), F.slice(words_in, F.col("k") + 1, F.col("size") - F.col("k")))).alias("side", "part"))
    sides = stored(sides.select(*phrase, "a", "k", "side", *part))
    asked = sides.select("lang", "p1", "p2", "p3", "p4").distinct().join(totals.select("lang", "ranges"), "lang")
    asked = asked.mapInArrow(routed, "lang string, p1 long, p2 long, p3 long, p4 long, range long")
    known = automata.groupBy("lang", "range").cogroup(asked.groupBy("lang", "range")).applyInArrow(looked_up, "lang string, p1 long, p2 long, p3 long, p4 long, n long")
    both = sides.join(known, ["lang", "p1", "p2", "p3", "p4"]).groupBy(*phrase, "a", "k").agg(*(F.sum(F.when(F.col("side") == i, F.col("n"))).alias(c) for i, c in enumerate("lr")))
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    scored = both.withColumn("score", score).groupBy(*phrase, "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> slice(array(w1, w2, w3, w4), i, m))))")
    longer = found.filter("size > 2").select("lang", F.col("a").alias("longer"), F.explode(inner).alias("part")).select("lang", "longer", *part)
    longer = longer.groupBy("lang", *(F.col(f"p{i}").alias(f"w{i}") for i in range(1, 5))).agg(F.max("longer").alias("longer"))
    kept = scored.join(longer, phrase, "left").filter(f"longer is null or cast(100 as decimal(3,0)) * longer < cast({covered} as decimal(3,0)) * a")
    order = [F.desc("cut.score"), F.desc("a")]
    top = stored(kept.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("place") <= best).drop("longer", "place"))

    spots = top.select("*", F.posexplode(F.filter(F.array("w1", "w2", "w3", "w4"), lambda w: w != 0)).alias("at", "code"))
    codes = spots.select("lang", "code").distinct()
    needed = spark.sparkContext.broadcast(frequent(codes.mapInArrow(keyed, "key long, n long"), 1))
    spelt = docs.mapInArrow(partial(spelt_words, needed=needed), "lang string, code long, word string").distinct()
    texts = spots.join(spelt, ["lang", "code"]).groupBy(*phrase, "a", "cut").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    texts = texts.withColumn("phrase", F.array_join("words.word", " ")).join(totals, "lang")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return texts.withColumn("rank", rank).filter(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
