"""Language-model scores by partial matching over bytes, next to a word-frequency baseline.

The model counts which byte follows each context of up to five bytes in the
training texts. A byte is predicted from the longest context seen; a byte not
seen there costs an escape, shrinks the context by one byte, and leaves out the
bytes that the longer context would have offered (their exclusion). Every
different byte seen in a context gives half a count to the escape.

Counts never pass through one place whole. Texts are dealt into chunks of
bounded size; each chunk asks for the distinct words and byte sequences that it
holds and gets their corpus figures back by shuffles, so a word or sequence
counts once per chunk however frequent it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimguard.llm.components import written
from claimguard.llm.textblocks import LOWER, blocks, word_hashes

ORDER = 5
CHUNK_BYTES = 40 << 20
SEQUENCES_PER_GROUP = 100_000
#: Bytes that UTF-8 never uses mark the start and the end of a text.
START, END = 0xFE, 0xFF
#: The bytes that UTF-8 can use, and the end.
ALPHABET = 0xF5 - 2 + 1
_END_WORD = np.zeros(1, np.uint64)
Level = tuple[np.ndarray, np.ndarray]


def sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, context and next byte packed into an integer) for every byte and end of the texts."""
    pad = bytes([START]) * ORDER
    raw = LOWER[np.frombuffer(pad + (bytes([END]) + pad).join(texts) + bytes([END]), np.uint8)]
    packed = np.zeros(len(raw) - ORDER, np.uint64)
    for k in range(ORDER + 1):
        packed = (packed << np.uint64(8)) | raw[k : len(raw) - ORDER + k]
    ends = np.cumsum([len(t) + ORDER + 1 for t in texts])
    at = np.flatnonzero(raw[ORDER:] != START) + ORDER
    return np.searchsorted(ends, at, "right"), packed[at - ORDER]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, present) of wanted values in sorted keys; position is 0 where absent."""
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def _summed(keys: np.ndarray, counts: np.ndarray) -> Level:
    """Distinct keys, sorted, with their summed counts."""
    # A stable sort only merges where the keys consist of sorted runs.
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _total(keys: np.ndarray, counts: np.ndarray) -> Level:
    """Distinct keys with their summed counts, without those that were never counted."""
    distinct, sums = _summed(keys, counts.astype(float))
    return distinct[sums > 0], sums[sums > 0]


def _values(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Value of each wanted key, all of which are among the sorted keys."""
    # Sorted searches stay in the processor's caches.
    order = np.argsort(wanted)
    found = np.empty(len(wanted))
    found[order] = values[np.searchsorted(keys, wanted[order])]
    return found


def log_probabilities(packed: np.ndarray, levels: list[Level]) -> np.ndarray:
    """log10 probability of each packed sequence's last byte after the bytes before it.

    ``levels[k]`` holds the sorted sequences of k context bytes and a next byte,
    with their counts.
    """
    byte = np.uint64(8)
    result = np.zeros(len(packed))
    active = np.arange(len(packed))
    above = None
    for k in range(len(levels) - 1, -1, -1):
        keys, counts = levels[k]
        mask = np.uint64((1 << 8 * (k + 1)) - 1)
        contexts, first = np.unique(keys >> byte, return_index=True)
        kinds = np.diff(np.append(first, len(keys))).astype(float)
        totals = np.add.reduceat(counts, first) if len(first) else np.zeros(0)
        wanted = packed[active] & mask
        at, seen = _find(contexts, wanted >> byte)
        total, kind = (np.where(seen, x[at] if len(x) else 0.0, 0.0) for x in (totals, kinds))
        if above is not None and len(above[0]):
            # What the next longer context offered is excluded here.
            longer, longer_first, longer_keys = above
            offered = counts[_find(keys, longer_keys & mask)[0]]
            lost = np.add.reduceat(offered, longer_first)
            lost_kinds = np.diff(np.append(longer_first, len(longer_keys)))
            up, had = _find(longer, (packed[active] & np.uint64((1 << 8 * (k + 2)) - 1)) >> byte)
            total -= np.where(had, lost[up], 0)
            kind -= np.where(had, lost_kinds[up], 0)
        place, hit = _find(keys, wanted)
        share = np.where(hit, (counts[place] if len(counts) else 0.0) - 0.5, 0.5 * kind)
        open_ = kind > 0
        result[active[open_]] += np.log10(share[open_] / total[open_])
        above = (contexts, first, keys)
        active = active[~hit]
    left = ALPHABET - len(levels[0][0])
    result[active] -= np.log10(max(left, 1))
    return result


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the chunks: consecutive rows of a task holding up to CHUNK_BYTES of text, or one longer text."""
    chunk, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        for start, texts in blocks(batch, "text"):
            add = sum(map(len, texts))
            if size and size + add > CHUNK_BYTES:
                chunk, size = chunk + 1, 0
            size += add
            part = batch.slice(start, len(texts))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array([chunk] * len(texts), pa.int64())], names=[*batch.schema.names, "chunk"])


def _count(of):
    """Distinct keys of every chunk in a task, with how often the training texts hold them."""

    def merged(parts: list[Level]) -> Level:
        return _summed(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))

    def batch_of(chunk: int, parts: list[Level]) -> pa.RecordBatch:
        keys, counts = merged(parts)
        return pa.record_batch({"chunk": pa.array(np.full(len(keys), chunk)), "key": pa.array(keys.view(np.int64)), "n": pa.array(counts.astype(np.int64))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []
        for batch in batches:
            chunks = batch.column("chunk").to_numpy()
            learn = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            for start, texts in blocks(batch, "text"):
                for chunk in np.unique(chunks[start : start + len(texts)]):
                    mine = [i for i in range(len(texts)) if chunks[start + i] == chunk]
                    number, keys = of([texts[i] for i in mine])
                    counted = learn[start + np.array(mine)][number]
                    only_asked = np.unique(keys[~counted])
                    if chunk != current and parts:
                        yield batch_of(current, parts)
                        parts = []
                    current = chunk
                    parts += [np.unique(keys[counted], return_counts=True), (only_asked, np.zeros(len(only_asked), np.int64))]
                    if len(parts) > 16:
                        parts = [merged(parts)]
        if parts:
            yield batch_of(current, parts)

    return run


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of the texts and one end per text; all are odd, so that even keys can stand for byte sequences."""
    number, words = word_hashes(texts)
    return np.append(number, np.arange(len(texts))), np.append(words, np.repeat(_END_WORD, len(texts))) | np.uint64(1)


def _predict(low: list[Level]):
    """log10 probability of all sequences of a group, which holds every sequence with the same last two context bytes."""

    def run(table: pa.Table) -> pa.Table:
        packed = table.column("key").to_numpy().astype(np.uint64)
        counts = table.column("n").to_numpy()
        levels = low + [_total(packed & np.uint64((1 << 8 * (k + 1)) - 1), counts) for k in range(2, ORDER + 1)]
        return pa.table({"key": table.column("key"), "value": pa.array(log_probabilities(packed, levels))})

    return run


def _score(texts_of: pa.Table, figures: pa.Table) -> pa.Table:
    """Score the texts of one chunk with the corpus figures it asked for."""
    keys, values = figures.column("key").to_numpy().view(np.uint64), figures.column("value").to_numpy()
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    odd = (keys & np.uint64(1)).astype(bool)
    words, word_counts, packed, logs = keys[odd], values[odd], keys[~odd] >> np.uint64(1), values[~odd]
    new_words = int(np.count_nonzero(word_counts < 0))
    word_counts = np.abs(word_counts)
    out = []
    for batch in texts_of.to_batches():
        for start, texts in blocks(batch, "text"):
            n = len(texts)
            number, hashes = _words(texts)
            counts = _values(words, word_counts, hashes)
            place, grams = sequences(texts)
            new, new_words = np.eye(1, n, dtype=np.int64)[0] * new_words, 0
            out.append(
                pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(start, n),
                        "held_out": batch.column("held_out").slice(start, n),
                        "n_tokens": pa.array(np.bincount(number, minlength=n)),
                        "n_known": pa.array(np.bincount(number, counts > 0, n).astype(np.int64)),
                        "word_logs": pa.array(np.bincount(number, np.log10(counts + 1), n)),
                        "score": pa.array(np.bincount(place, _values(packed, logs, grams), n)),
                        "new_words": pa.array(new),
                    }
                )
            )
    return pa.Table.from_batches(out)


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the rows of ``docs`` whose ``held_out`` is false and score the texts of all rows.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; other columns are ignored.
    A-Z is lower-cased before anything is counted. Returns per row:

    * ``doc_id``, ``held_out`` (null counts as held out)
    * ``n_tokens``: words and one end; ``n_known``: those of them seen in training
    * ``train_tokens``: tokens in all training texts
    * ``base_score``: log10 probability under add-one word frequencies
    * ``score``: log10 probability of the bytes and the end under partial matching

    A null text counts as empty, whose only token is its end. Without any
    training text every byte is equally likely.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("held_out", F.lit(True)).alias("held_out"))
    # Few large chunks ask for fewer figures than many small ones.
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // CHUNK_BYTES))
    dealt = written(texts.coalesce(tasks).mapInArrow(_deal, "doc_id long, text string, held_out boolean, chunk long"), "chunks")
    keyed = "chunk long, key long, n long"

    grams = written(dealt.mapInArrow(_count(sequences), keyed), "sequences")
    totals = written(grams.groupBy("key").agg(F.sum("n").alias("n")), "contexts")
    # Pairs of bytes: at most 65,536 rows, whatever the corpus.
    pairs = totals.where("n > 0").groupBy(F.col("key").bitwiseAND(0xFFFF).alias("key")).agg(F.sum("n").alias("n"), F.count("*").alias("longer")).collect()
    pair_keys, pair_counts = np.array([r.key for r in pairs], np.uint64), np.array([r.n for r in pairs], float)
    low = [_total(pair_keys & np.uint64(0xFF), pair_counts), _total(pair_keys, pair_counts)]
    # Sequences with the same two context bytes stay together; rare contexts share a group.
    groups = 1 + sum(r.longer for r in pairs) // SEQUENCES_PER_GROUP
    context = F.xxhash64(F.shiftright("key", 8).bitwiseAND(0xFFFF))
    logs = totals.groupBy(F.pmod(context, F.lit(groups)).alias("group")).applyInArrow(_predict(low), "key long, value double")
    # Odd keys are words, even keys byte sequences.
    gram_figures = grams.join(logs, "key").select("chunk", F.shiftleft("key", 1).alias("key"), "value")

    by_key = Window.partitionBy("key")
    count = F.sum("n").over(by_key).cast("double")
    # The first chunk that asks for a word gets a negative count, so that distinct words can be counted later.
    first = F.row_number().over(by_key.orderBy("chunk")) == 1
    word_figures = dealt.mapInArrow(_count(_words), keyed).select("chunk", "key", F.when(first, -count).otherwise(count).alias("value"))

    figures = word_figures.union(gram_figures)
    columns = "doc_id long, held_out boolean, n_tokens long, n_known long, word_logs double, score double, new_words long"
    scored = written(dealt.groupBy("chunk").cogroup(figures.groupBy("chunk")).applyInArrow(_score, columns), "scores")
    corpus = scored.agg(F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))).alias("tokens"), F.sum("new_words").alias("words")).first()
    tokens = corpus.tokens or 0
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("word_logs") - F.col("n_tokens") * F.log10(F.lit(float(tokens + (corpus.words or 0) + 1)))).alias("base_score"),
        "score",
    )
