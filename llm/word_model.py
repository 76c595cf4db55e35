"""Score texts with a hierarchical Pitman-Yor model of words.

Every word is drawn in the restaurant of its context, the word before it.  Words
that make up less than one in ``LEAST_SHARE`` of all words share a restaurant with
those that end in the same byte, so there are at most ``LEAST_SHARE`` + 257
restaurants, however large the corpus is.  All of them share one parent, which
holds the words' overall counts.  The parent draws its own words from a continuous
distribution: no two of its tables serve the same word, so its seating is known.  A
word that no training text has is one further outcome, a new table of the parent.

Customers are counted over all training texts.  Seatings are sampled by Gibbs
sweeps: given the restaurants' totals, the tables of different words are
independent, so each task reseats its own words; the totals are summed anew after
every sweep.  Random numbers are hashes of word, context and sweep, so a repeated
task seats its customers as before.  Predictive probabilities are averaged over the
sampled seatings, and those of a context add up to 1.

The probabilities of the most frequent words, up to ``SENT_PAIRS`` of them, are sent
to all tasks.  All other words, however many, are looked up where their probabilities
are: texts send them there in bundles, so scores do not depend on that bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.language import held_out
from llm.words import Words, chunks, mixed
from tiered.session import materialize

START = 256
SHARED_CONTEXTS = 257
END_WORD = np.int64(7046029254386353131)

LEAST_SHARE = 50_000
SENT_PAIRS = 1 << 22
SWEEPS = 2
CONCENTRATION = 1.0
STEPS_PER_DOUBLING = 16
HELD_PAIRS = 1 << 21

BASE_ADDED = 0.1

#: Words are looked up by blocks of their hashes: at least so many bits of them, and more where a block would get more tokens.
LEAST_BLOCK_BITS = 5
BLOCK_TOKENS = 1 << 22
#: Texts whose places fit into 16 bits.
BUNDLED_TEXTS = 1 << 15
BUNDLES = "block int, ids array<long>, words array<long>, times array<int>, contexts array<short>, places array<short>"
SCORED = "doc_id long, n_tokens long, n_known long, base_score double, score double"
SCORED_COLUMNS = [column.split(" ")[0] for column in SCORED.split(", ")]


def tokens(texts: pa.Array, leading: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word hash and context of every token: a text's words, lower-cased in A-Z, and one end.

    ``leading`` holds the sorted hashes of the words that are contexts of their own.
    """
    words = Words(texts, lower=True)
    n, ends = len(words), words.bounds[1:] + np.arange(len(texts))
    rows = np.repeat(np.arange(len(texts)), words.counts + 1)
    hashes, after = np.full(n + len(texts), END_WORD), np.full(n + len(texts), START, dtype=np.int32)
    inner = np.ones(n + len(texts), dtype=bool)
    inner[ends] = False
    hashes[inner] = words.hashes().view(np.int64)
    if n:
        place, found = _places(leading, hashes[inner])
        after[inner] = np.where(found, place + SHARED_CONTEXTS, words.data[words.ends - 1])
    return rows, hashes, np.concatenate([[np.int32(START)], after[:-1]])


def _places(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands in the sorted ``known``, and whether it does."""
    if not len(known):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    place = np.searchsorted(known, wanted).clip(max=len(known) - 1)
    return place, known[place] == wanted


def _summed(hashes: np.ndarray, contexts: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(hashes ^ (contexts.astype(np.int64) << 40))  # the same pairs stand together
    hashes, contexts, times = hashes[order], contexts[order], times[order]
    first = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (contexts[1:] != contexts[:-1])]))
    return hashes[first], contexts[first], np.add.reduceat(times, first)


def _counted(training: DataFrame, leading: np.ndarray, by_context: bool) -> DataFrame:
    """``word, context, n``: tokens summed within each task; every context is 0 unless ``by_context``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def packed() -> pa.RecordBatch:
            found = _summed(*(np.concatenate(c) for c in zip(*held)))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["word", "context", "n"])

        for batch in batches:
            for part in chunks(batch):
                _, hashes, contexts = tokens(part.column("text"), leading)
                held.append(_summed(hashes, contexts if by_context else np.zeros_like(contexts), np.ones(len(hashes), dtype=np.int64)))
                if sum(len(h[0]) for h in held) > HELD_PAIRS:
                    yield packed()
        if held:
            yield packed()

    return training.select("text").mapInArrow(count, "word long, context int, n long")


def leading_words(training: DataFrame) -> np.ndarray:
    """Sorted hashes of the words that make up at least one in ``LEAST_SHARE`` of all tokens."""
    counts = _counted(training, np.zeros(0, dtype=np.int64), by_context=False).groupBy("word").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    found = counts.filter((F.col("n") * LEAST_SHARE >= total) & (F.col("word") != int(END_WORD))).select("word").toArrow()
    return np.sort(found.column("word").to_numpy())


def count_customers(training: DataFrame, leading: np.ndarray) -> DataFrame:
    """``word``, its ``total`` and its ``customers``, a list of contexts and counts, over all training texts.

    One shuffle by word serves both sums: each task sends a word at most once per context and
    ``HELD_PAIRS`` counts, so frequent words stay small.
    """
    counted = _counted(training, leading, by_context=True).repartition("word")
    pairs = counted.groupBy("word", "context").agg(F.sum("n").alias("n"))
    return pairs.groupBy("word").agg(F.sum("n").alias("total"), F.collect_list(F.struct("context", "n")).alias("customers"))


@dataclass
class Totals:
    """Customers and tables of each context restaurant, and the parent's number of words."""

    customers: np.ndarray
    tables: np.ndarray
    words: int
    discount: float
    parent_discount: float

    def new_table(self) -> np.ndarray:
        """Each context's chance to draw from the parent."""
        return (CONCENTRATION + self.discount * self.tables) / (CONCENTRATION + self.customers)

    def parent(self, tables: np.ndarray) -> np.ndarray:
        """The parent's probability of words with so many tables in all contexts."""
        return (tables - self.parent_discount) / (CONCENTRATION + self.tables.sum())

    def unseen(self) -> float:
        """The parent's probability of any word not seen in training."""
        return (CONCENTRATION + self.parent_discount * self.words) / (CONCENTRATION + self.tables.sum())


def seat(keys: np.ndarray, customers: np.ndarray, draw: np.ndarray, totals: Totals, contexts: np.ndarray) -> np.ndarray:
    """Seat each dish's customers anew and return its tables; ``draw`` is the parent's probability of the dish.

    The first customer opens a table.  Later ones come one by one at first, then in
    groups that grow with the restaurant, as a customer's chance of a new table hardly
    changes within a group; a group opens its expected number of tables, rounded up
    or down by chance.  ``keys`` are 64-bit values from which the chances are drawn.
    """
    tables, seated = np.ones(len(customers), dtype=np.int64), np.ones(len(customers), dtype=np.int64)
    left = np.flatnonzero(customers > 1)
    while len(left):
        group = np.minimum(customers[left] - seated[left], np.maximum(1, seated[left] // STEPS_PER_DOUBLING))
        new = (CONCENTRATION + totals.discount * totals.tables[contexts[left]]) * draw[left]
        old = np.maximum(seated[left] - totals.discount * tables[left], 1e-9)
        chance = mixed(keys[left] + seated[left].astype(np.uint64)) / 2.0**64
        tables[left] += np.minimum(group, np.floor(group * (new / (new + old)) + chance).astype(np.int64))
        seated[left] += group
        left = left[seated[left] < customers[left]]
    return tables


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, context and count of the entries of a column of customers."""
    owner = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))
    flat = column.flatten()
    return owner, flat.field("context").to_numpy(), flat.field("n").to_numpy()


def _sampled(batch: pa.RecordBatch, states: list[Totals]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tables of each entry and of each word after one Gibbs sweep from each of ``states``."""
    owner, contexts, customers = _flat(batch.column("customers"))
    words = batch.column("word").to_numpy().view(np.uint64)[owner]
    of_word = np.bincount(owner, minlength=batch.num_rows)
    for sweep, totals in enumerate(states):
        keys = mixed(words ^ mixed(contexts.astype(np.uint64) * np.uint64(SWEEPS) + np.uint64(sweep + 1)))
        tables = seat(keys, customers, totals.parent(of_word)[owner], totals, contexts)
        of_word = np.bincount(owner, weights=tables, minlength=batch.num_rows)
        yield tables, of_word


def restaurant_totals(words: DataFrame, contexts: int) -> list[Totals]:
    """The restaurants' totals at first, with one table a dish, and after each of ``SWEEPS`` Gibbs sweeps.

    Discounts follow from how many dishes have one customer and how many have two.
    """
    rare = words.agg(*(F.coalesce(F.count_if(F.size("customers") == n), F.lit(0)) for n in (1, 2)), F.count("*")).first()
    entries = words.select(F.explode("customers").alias("c")).select("c.context", "c.n")
    sums = entries.groupBy("context").agg(
        F.sum("n").alias("customers"), F.count("*").alias("tables"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")
    ).toArrow()
    found = {c: sums.column(c).to_numpy() for c in sums.column_names}
    customers, tables = np.zeros(contexts), np.zeros(contexts)
    customers[found["context"]], tables[found["context"]] = found["customers"], found["tables"]
    once, twice = found["once"].sum(), found["twice"].sum()
    share = [float(min(0.95, max(0.05, a / (a + 2 * b) if a else 0.5))) for a, b in ((once, twice), rare[:2])]
    states = [Totals(customers, tables, rare[2], *share)]

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(contexts)
        for batch in batches:
            if batch.num_rows:
                *_, (found_tables, _) = _sampled(batch, states)
                found += np.bincount(_flat(batch.column("customers"))[1], weights=found_tables, minlength=contexts)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["context", "tables"])

    for _ in range(SWEEPS):
        swept = words.select("word", "customers").mapInArrow(sweep, "context long, tables double").groupBy("context").agg(F.sum("tables").alias("tables")).toArrow()
        tables = np.zeros(contexts)
        tables[swept.column("context").to_numpy()] = swept.column("tables").to_numpy()
        states.append(replace(states[0], tables=tables))
    return states


def word_probabilities(words: DataFrame, states: list[Totals]) -> DataFrame:
    """``word, total``, the log10 probability in contexts without the word (``parent``, before the context's share), and in those with it."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = np.mean([t.new_table() for t in states[1:]], axis=0)
        for batch in batches:
            if not batch.num_rows:
                continue
            owner, contexts, customers = _flat(batch.column("customers"))
            parent, own = np.zeros(batch.num_rows), np.zeros(len(owner))
            for (tables, of_word), totals in zip(_sampled(batch, states[:-1]), states[1:]):
                parent += totals.parent(of_word) / SWEEPS
                own += (customers - totals.discount * tables) / (CONCENTRATION + totals.customers[contexts]) / SWEEPS
            inside = np.log10(own + share[contexts] * parent[owner]).astype(np.float32)
            entries = pa.StructArray.from_arrays([pa.array(contexts), pa.array(inside)], ["context", "p"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)), pa.int32()), entries)
            columns = [batch.column("word"), batch.column("total"), pa.array(np.log10(parent)), lists]
            yield pa.RecordBatch.from_arrays(columns, ["word", "total", "parent", "inside"])

    return words.mapInArrow(predict, "word long, total long, parent double, inside array<struct<context: int, p: float>>")


def _most_frequent(model: DataFrame) -> tuple[pa.Table, DataFrame]:
    """The most frequent words of ``model``, as many as have ``SENT_PAIRS`` probabilities in all, and the other words.

    The former are sorted by word and their probabilities by context.

    Words are taken by classes of similar frequency, eight for each doubling.
    """
    level = F.floor(F.log2("total") * 8)
    sizes = model.groupBy(level.alias("level")).agg(F.sum(F.size("inside")).alias("pairs")).orderBy(F.desc("level")).collect()
    least, pairs = None, 0
    for row in sizes:
        pairs += row.pairs
        if pairs > SENT_PAIRS:
            break
        least = row.level
    frequent = F.lit(False) if least is None else level >= least
    chosen = model.filter(frequent).withColumn("inside", F.sort_array("inside")).orderBy("word")
    return chosen.toArrow().combine_chunks(), model.filter(~frequent)


def _bundled(ids: pa.Array, rows: np.ndarray, hashes: np.ndarray, contexts: np.ndarray, bits: int) -> pa.RecordBatch:
    """``BUNDLES`` of the given tokens, one row for each block of words that they have.

    A bundle lists its texts' ids, its distinct words with how often each occurs, and by
    word the context of each occurrence and the place of its text among the ids.
    """
    order = np.argsort(hashes.view(np.uint64))
    rows, hashes, contexts = rows[order], hashes[order], contexts[order].astype(np.uint16).view(np.int16)
    blocks = (hashes.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int32)
    cuts = np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1], [True]]))
    bundles = []
    for a, b in zip(cuts, cuts[1:]):
        used = np.bincount(rows[a:b], minlength=len(ids)) > 0
        first = np.flatnonzero(np.concatenate([[True], hashes[a + 1 : b] != hashes[a : b - 1]]))
        places = (np.cumsum(used) - 1).astype(np.int16)[rows[a:b]]
        bundles.append((ids.filter(pa.array(used)), hashes[a:b][first], np.diff(first, append=b - a).astype(np.int32), contexts[a:b], places))
    lists = []
    for column in zip(*bundles):
        ends = np.cumsum([0, *map(len, column)]).astype(np.int32)
        lists.append(pa.ListArray.from_arrays(ends, pa.concat_arrays([pa.array(part) for part in column])))
    return pa.RecordBatch.from_arrays([pa.array(blocks[cuts[:-1]]), *lists], ["block", "ids", "words", "times", "contexts", "places"])


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """The log10 probability of every text of ``docs`` under a model of the texts of ``training``.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that training
    has), train_tokens, base_score (add-0.1 smoothed word counts) and score.  A
    missing or empty text is its end alone.  Rows that repeat an id are scored as
    one text, in which each of them has its end; so are rows without an id.
    Without training texts every token is unseen.  Only doc_id and text are read.
    """
    leading = leading_words(training)
    contexts = SHARED_CONTEXTS + len(leading)
    words = materialize(count_customers(training, leading), "word-customers")
    seen = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count("*")).first()
    states = restaurant_totals(words, contexts)
    model = materialize(word_probabilities(words, states), "word-probabilities")
    shares = np.log10(np.mean([t.new_table() for t in states[1:]], axis=0))
    unseen = float(np.log10(np.mean([t.unseen() for t in states[1:]])))
    all_tokens, base_size = seen[0], seen[0] + BASE_ADDED * (seen[1] + 1)

    top, others = _most_frequent(model)
    inside = top.column("inside").combine_chunks()
    lengths, inside = inside.value_lengths().to_numpy(zero_copy_only=False), inside.flatten()
    base = np.log10((top.column("total").to_numpy() + BASE_ADDED) / base_size)
    sent = (top.column("word").to_numpy(), base, top.column("parent").to_numpy(), lengths, inside.field("context").to_numpy(), inside.field("p").to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(sent)

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, base, parent, lengths, inner, inside = shared.value
        pairs = np.repeat(np.arange(len(known)) * contexts, lengths) + inner
        for batch in batches:
            for part in chunks(batch):
                rows, hashes, context = tokens(part.column("text"), leading)
                at, found = _places(known, hashes)
                size, rows_found, at, context = part.num_rows, rows[found], at[found], context[found]
                n_tokens, n_known = np.bincount(rows, minlength=size), np.bincount(rows_found, minlength=size)
                scores = [np.zeros(size)] * 2
                if len(at):
                    place, followed = _places(pairs, at * contexts + context)
                    score = np.where(followed, inside[place], shares[context] + parent[at])
                    scores = [np.bincount(rows_found, weights=w, minlength=size) for w in (base[at], score)]
                columns = [part.column("doc_id"), *map(pa.array, (n_tokens, n_known, *scores))]
                yield pa.RecordBatch.from_arrays(columns, SCORED_COLUMNS)

    texts = docs.select("doc_id", "text")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = max(LEAST_BLOCK_BITS, (max(all_tokens, size // 8) // BLOCK_TOKENS).bit_length())

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def packed() -> Iterator[pa.RecordBatch]:
            ids, rows, hashes, context = pa.concat_arrays([h[0] for h in held]), *(np.concatenate(c) for c in list(zip(*held))[1:])
            held.clear()
            cuts = np.searchsorted(rows, np.arange(0, len(ids) + BUNDLED_TEXTS, BUNDLED_TEXTS))
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a:
                    first = i * BUNDLED_TEXTS
                    yield _bundled(ids.slice(first, BUNDLED_TEXTS), rows[a:b] - first, hashes[a:b], context[a:b], bits)

        for batch in batches:
            for part in chunks(batch):
                rows, hashes, context = tokens(part.column("text"), leading)
                other = ~_places(shared.value[0], hashes)[1]
                held.append((part.column("doc_id"), rows[other] + sum(len(h[0]) for h in held), hashes[other], context[other]))
                if sum(len(h[1]) for h in held) > HELD_PAIRS:
                    yield from packed()
        if held:
            yield from packed()

    def look_up(asked: pa.Table, known: pa.Table) -> pa.Table:
        lists = [asked.column(c).combine_chunks() for c in ("ids", "words", "times", "contexts", "places")]
        n_texts, *_, n_tokens = (c.value_lengths().to_numpy(zero_copy_only=False) for c in lists)
        ids, words, times, context, places = (c.flatten() for c in lists)
        times, context = times.to_numpy(), context.to_numpy().view(np.uint16).astype(np.int64)
        rows = places.to_numpy() + np.repeat(np.cumsum(n_texts, dtype=np.int64) - n_texts, n_tokens)

        known = known.sort_by("word").combine_chunks()
        at, found = _places(known.column("word").to_numpy(), words.to_numpy())
        total, parent = np.zeros(len(at)), np.full(len(at), unseen)
        total[found], parent[found] = known.column("total").to_numpy()[at[found]], known.column("parent").to_numpy()[at[found]]
        score = shares[context] + np.repeat(parent, times)
        if len(known):
            inside = known.column("inside").combine_chunks()
            owner = np.repeat(np.arange(len(known)), inside.value_lengths().to_numpy(zero_copy_only=False))
            pairs, own = owner * contexts + inside.flatten().field("context").to_numpy(), inside.flatten().field("p").to_numpy()
            order = np.argsort(pairs, kind="stable")
            place, followed = _places(pairs[order], np.repeat(np.where(found, at, -1), times) * contexts + context)
            score[followed] = own[order[place[followed]]]
        base = np.repeat(np.log10((total + BASE_ADDED) / base_size), times)
        n_known, base, score = (np.bincount(rows, weights=w, minlength=len(ids)) for w in (np.repeat(found, times), base, score))
        return pa.table([ids, np.zeros(len(ids), dtype=np.int64), n_known.astype(np.int64), base, score], SCORED_COLUMNS)

    others = others.withColumn("block", F.shiftrightunsigned("word", 64 - bits).cast("int")).groupBy("block")
    looked = texts.mapInArrow(rare, BUNDLES).groupBy("block").cogroup(others).applyInArrow(look_up, SCORED)
    summed = texts.mapInArrow(common, SCORED).unionByName(looked)
    summed = summed.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    return summed.select("doc_id", "n_tokens", "n_known", F.lit(all_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def word_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every document of ``root`` under a model learned from nine tenths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scored = score_texts(docs, docs.filter(~held_out(10, 0)))
    return scored.select("doc_id", held_out(10, 0).alias("held_out"), *scored.columns[1:])
