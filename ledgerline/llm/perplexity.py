"""Score texts with an interpolated word bigram model of the corpus.

The model mixes three estimates of a word: uniform, its share of all words,
and its share after the word before it. The weights depend on how often that
context occurs; expectation-maximisation finds them on training documents that
the counts leave out (deleted interpolation). The final counts use all
training documents.

The corpus has more bigrams than rows can carry well, so documents are packed
into chunks. A chunk asks for the counts of its distinct n-grams in sorted
arrays; each task adds up one range of n-gram hashes over all chunks and
answers in the same order. No task holds more than a chunk or a range. Ranges
in which a chunk has no n-gram get no row from it, so there are never more rows
than n-grams.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import arrays
from ledgerline.llm.storage import stored

CHUNK_BYTES = 4 << 20
RANGE_BYTES = 12 << 20  # text for each range of hashes
TASKS = 4  # tasks that score the text of a range
BUCKETS = 48  # contexts by the bits of their count
STEPS = 8  # bins for each factor of two of a probability
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, and for what precedes its first word


def _packer(batches):
    """For mapInArrow: documents (id, train, tune, text) as chunks; tuning documents have their own."""
    open_rows: dict[bool, list] = {True: [], False: []}
    sizes = {True: 0, False: 0}

    def close(tune: bool) -> pa.RecordBatch:
        table = pa.Table.from_batches(open_rows[tune]).combine_chunks()
        open_rows[tune], sizes[tune] = [], 0
        lists = [pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), pa.concat_arrays(table.column(c).chunks))
                 for c in ("id", "train", "text")]
        return pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().int >> 65]), pa.array([tune]), *lists],
                                          ["chunk", "tune", "id", "train", "text"])

    for batch, data, _ in arrays.slices(batches, "text"):
        for tune in (True, False):
            part = batch.filter(batch.column("tune") if tune else pa.compute.invert(batch.column("tune")))
            if part.num_rows:
                open_rows[tune].append(part)
                sizes[tune] += part.column("text").nbytes
                if sizes[tune] >= CHUNK_BYTES:
                    yield close(tune)
    for tune in (True, False):
        if open_rows[tune]:
            yield close(tune)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each token its hash (even) and its bigram's (odd), and each text's first token."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    parts, firsts, total = [], [0], 0
    for piece, data, offsets in arrays.slices([batch], "text"):
        words = arrays.find_words(data, offsets)
        ends = words.firsts[1:]
        parts.append(np.insert(words.hashes, ends, END))
        firsts.extend(total + ends + np.arange(1, len(ends) + 1))
        total += len(parts[-1])
    tokens = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)  # a text follows an end
    return tokens & ~np.uint64(1), arrays.mix(arrays.mix(before) + tokens) | np.uint64(1), np.array(firsts)


def _distinct(tokens: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct n-grams, and where each token and then each pair is among them."""
    return np.unique(np.concatenate([tokens, pairs]), return_inverse=True)


def _pack(keys: np.ndarray) -> np.ndarray:
    """Sorted hashes as steps from one to the next, highest bytes first together: these are 0 and compress away."""
    return np.ascontiguousarray(np.diff(keys, prepend=np.uint64(0)).astype(">u8").view(np.uint8).reshape(-1, 8).T).ravel()


def _unpack(packed: np.ndarray) -> np.ndarray:
    """The hashes that :func:`_pack` was given."""
    return np.cumsum(np.ascontiguousarray(packed.reshape(8, -1).T).view(">u8").ravel().astype(np.uint64), dtype=np.uint64)


def _asker(ranges: int):
    """A function for mapInArrow: a chunk's distinct n-grams and own counts, by range."""

    def ask(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                tokens, pairs, firsts = _grams(batch.column("text")[row].values)
                keys, places = _distinct(tokens, pairs)
                own = np.repeat(np.array(batch.column("train")[row].values.to_numpy(zero_copy_only=False), bool), np.diff(firsts))
                counts = np.bincount(places, weights=np.concatenate([own, own]), minlength=len(keys)).astype(np.uint32)
                cuts = np.searchsorted(keys >> np.uint64(32), (np.arange(ranges + 1) << 32) // ranges)
                full = np.flatnonzero(np.diff(cuts))
                parts = list(zip(cuts[full], cuts[full + 1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full, pa.int32()), pa.array([batch.column("chunk")[row].as_py()] * len(full), pa.int64()),
                     pa.array([batch.column("tune")[row].as_py()] * len(full)), arrays.as_binary([_pack(keys[a:b]) for a, b in parts]),
                     arrays.as_binary([counts[a:b] for a, b in parts])], ["part", "chunk", "tune", "keys", "counts"])

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """For applyInArrow: the counts of one range over all chunks, for each chunk; and the range's totals."""
    keys = [_unpack(np.frombuffer(x.as_buffer(), np.uint8)) for x in table.column("keys")]
    counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("counts")])
    tune = np.repeat(table.column("tune").to_numpy(), [len(x) for x in keys])
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    full = np.bincount(places, weights=counts, minlength=len(distinct)).astype(np.uint32)
    fit = np.bincount(places, weights=counts * ~tune, minlength=len(distinct)).astype(np.uint32)
    words = distinct & np.uint64(1) == 0
    cuts = np.cumsum([len(x) for x in keys])[:-1]
    tuned = table.column("tune").to_pylist()
    # Tuning chunks need the counts without them, too.
    answers = [np.concatenate([full[p], fit[p]]) if t else full[p] for p, t in zip(np.split(places, cuts), tuned)]
    none = [None] * len(answers)
    return pa.table({
        "part": pa.array([*table.column("part").to_pylist(), table.column("part")[0].as_py()], pa.int32()),
        "chunk": pa.array([*table.column("chunk").to_pylist(), None], pa.int64()),
        "tune": pa.array([*tuned, None], pa.bool_()),
        "counts": pa.concat_arrays([arrays.as_binary(answers), pa.array([None], pa.binary())]),
        "totals": pa.array([*none, [int(full[words].sum()), int((full[words] > 0).sum()), int(fit[words].sum()), int((fit[words] > 0).sum())]],
                           pa.list_(pa.int64()))})


def _token_counts(batch: pa.RecordBatch, row: int, fit: bool):
    """Counts of each token, its context and its bigram, and each text's first token."""
    tokens, pairs, firsts = _grams(batch.column("text")[row].values)
    keys, places = _distinct(tokens, pairs)
    parts = [np.frombuffer(x["counts"].as_buffer(), np.uint32) for x in batch.column("answers")[row].values]
    if batch.column("tune")[row].as_py():
        parts = [x[len(x) // 2:] if fit else x[:len(x) // 2] for x in parts]
    counts = np.concatenate(parts).astype(np.int64)
    own, both = counts[places[:len(tokens)]], counts[places[len(tokens):]]
    # What precedes a first word is an end, which the chunk always has.
    end = counts[np.searchsorted(keys, END & ~np.uint64(1))]
    return own, np.concatenate([[end], own[:-1]]), both, firsts


def _bucket(contexts: np.ndarray) -> np.ndarray:
    return np.frexp(contexts.astype(float))[1].clip(0, BUCKETS - 1)


def _bins(share: np.ndarray) -> np.ndarray:
    """Probabilities in STEPS bins for each factor of two; -1 for 0."""
    return np.where(share > 0, np.rint(-np.log2(np.maximum(share, 1e-300)) * STEPS), -1).astype(int)


def _binner(total: int):
    """A function for mapInArrow: held-out tokens by context bucket and binned estimates."""

    def count(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                own, context, both, _ = _token_counts(batch, row, fit=True)
                rows = np.stack([_bucket(context), _bins(own / max(total, 1)), _bins(both / np.maximum(context, 1))])
                found, n = np.unique(rows, axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int32()) for x in found), pa.array(n, pa.int64())],
                                                 ["bucket", "word", "pair", "n"])

    return count


def fit_weights(bins: np.ndarray, uniform: float, rounds: int = 100) -> np.ndarray:
    """Weights (uniform, word, bigram) of each bucket, from rows (bucket, word bin, pair bin, n)."""
    weights = np.tile([0.2, 0.4, 0.4], (BUCKETS, 1))
    weights[0] = [0.5, 0.5, 0]  # an unknown context has no bigrams
    if len(bins):
        bucket, n = bins[:, 0], bins[:, 3]
        word, pair = (np.where(bins[:, i] < 0, 0, 2.0 ** (-bins[:, i] / STEPS)) for i in (1, 2))
        estimates = np.stack([np.full(len(n), uniform), word, pair], axis=1)
        prior = weights.copy()  # one token a bucket, which keeps every weight above 0
        for _ in range(rounds):
            parts = weights[bucket] * estimates
            parts *= (n / parts.sum(axis=1))[:, None]
            sums = prior + np.stack([np.bincount(bucket, parts[:, i], BUCKETS) for i in range(3)], axis=1)
            weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def _scorer(total: int, distinct: int, weights: np.ndarray):
    """A function for mapInArrow: the scores of each document of the chunks."""

    def score(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                own, context, both, firsts = _token_counts(batch, row, fit=False)
                mix = weights[_bucket(context)]
                share = mix[:, 0] / (distinct + 1) + mix[:, 1] * own / max(total, 1) + mix[:, 2] * both / np.maximum(context, 1)
                base = np.log10((own + 0.5) / (total + 0.5 * (distinct + 1)))
                at = firsts[:-1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[row].values, pa.array(np.diff(firsts), pa.int64()),
                     pa.array(np.add.reduceat((own > 0).astype(np.int64), at)), pa.array([total] * len(at), pa.int64()),
                     pa.array(np.add.reduceat(base, at)), pa.array(np.add.reduceat(np.log10(share), at))],
                    ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return score


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) for each row of ``docs``.

    The model learns from the rows where ``train`` holds. Tokens are runs without
    ASCII white space, A-Z in lower case, and one end for each text, also for a
    null or empty one. ``base_score`` is the log10 probability under smoothed
    word shares alone, ``score`` under the model. Without training rows the model
    is uniform.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(train, F.lit(False)).alias("train"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("tune", F.col("train") & (F.pmod(F.xxhash64("id", "text"), F.lit(12)) == 0))
    id_type = texts.schema["id"].dataType.simpleString()
    chunks = stored(texts.mapInArrow(_packer, f"chunk long, tune boolean, id array<{id_type}>, train array<boolean>, text array<binary>"), "chunks")
    size = chunks.agg(F.sum(F.expr("aggregate(text, 0L, (n, x) -> n + octet_length(x))"))).first()[0] or 0
    ranges = max(1, -(-size // RANGE_BYTES))
    asked = chunks.mapInArrow(_asker(ranges), "part int, chunk long, tune boolean, keys binary, counts binary")
    answers = stored(asked.groupBy("part").applyInArrow(_answer, "part int, chunk long, tune boolean, counts binary, totals array<long>"), "counts")
    total, distinct, fit_total, fit_distinct = (n or 0 for n in answers.agg(*[F.sum(F.col("totals")[i]) for i in range(4)]).first())

    def answered(chunks: DataFrame, answers: DataFrame) -> DataFrame:
        """Chunks with their answers, which are as many as their own n-grams.

        Each task gets few of them, as Spark may hand all of a task's rows to Python at once.
        """
        tasks = ranges * TASKS
        by_chunk = (answers.where("chunk is not null").select("part", "chunk", "counts").repartition(tasks, "chunk").groupBy("chunk")
                    .agg(F.array_sort(F.collect_list(F.struct("part", "counts"))).alias("answers")))
        return chunks.repartition(tasks, "chunk").join(by_chunk, "chunk")

    bins = (answered(chunks.where("tune"), answers.where("tune")).mapInArrow(_binner(fit_total), "bucket int, word int, pair int, n long")
            .groupBy("bucket", "word", "pair").agg(F.sum("n").alias("n")).toPandas().to_numpy())
    weights = fit_weights(bins, 1 / (fit_distinct + 1))
    return (answered(chunks, answers).mapInArrow(_scorer(total, distinct, weights), f"id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
            .withColumnRenamed("id", id_col))
