"""Find the documents that match queries best, by the words they share.

An index keeps, for every document, how often it has each word of the queries.
Tasks turn a block of documents into one list for each word, the highest
impacts first, and read the lists of a query side by side. What was read of a
document is the lower bound of its score; the next entries of the lists where
it has not turned up yet bound what may come. Reading goes on until no other
document can reach the best ones, and then for those alone until their scores
are complete. The best of all blocks are ranked at the end. Work and memory of
a task depend on its block and on a bounded part of the queries.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import arrays
from ledgerline.llm.storage import stored

QUERY_BYTES = 16 << 20  # query text that tasks hold at once
BLOCK_ENTRIES = 4 << 20  # index entries of a block
FIRST_READ = 256  # entries of each list that a first turn reads
SALTS = 32


def _words(text: bytes) -> np.ndarray:
    return np.unique(arrays.find_words(np.frombuffer(text, np.uint8), np.array([0, len(text)]), arrays.ALPHANUMERIC).hashes)


def _indexer(shared):
    """A function for mapInArrow: (id, words, terms, counts) for (id, text).

    ``terms`` has the places of the document's words in the sorted vocabulary.
    """

    def index(batches):
        vocabulary = shared.value
        for batch, data, offsets in arrays.slices(batches, "text"):
            words = arrays.find_words(data, offsets, arrays.ALPHANUMERIC)
            sizes = np.diff(words.firsts)
            terms = np.searchsorted(vocabulary, words.hashes)
            known = np.flatnonzero(vocabulary[np.minimum(terms, len(vocabulary) - 1)] == words.hashes) if len(vocabulary) else np.zeros(0, int)
            owner = np.repeat(np.arange(len(sizes)), sizes)[known]
            keys, counts = np.unique(owner * len(vocabulary) + terms[known], return_counts=True)
            owner, terms = np.divmod(keys, max(len(vocabulary), 1))
            bounds = np.searchsorted(owner, np.arange(len(sizes) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(x.astype(np.int32))) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes.astype(np.int64)), *lists], ["id", "words", "terms", "counts"])

    return index


class _Lists(NamedTuple):
    """The lists of a block one after the other: documents and impacts, and where each word's list starts."""

    docs: np.ndarray
    impacts: np.ndarray
    starts: np.ndarray


class _Queries(NamedTuple):
    """Words of each query, weights of all words, and the number of documents with words and of their words."""

    terms: list[np.ndarray]
    weights: np.ndarray
    documents: int
    words: int


def _lists(block: pa.Table, queries: _Queries) -> _Lists:
    terms, counts = (np.concatenate([np.zeros(0, np.int64), *(x.flatten().to_numpy() for x in block.column(c).chunks)]).astype(np.int64) for c in ("terms", "counts"))
    # Python's whole numbers do not overflow for long documents of a large corpus.
    length = np.array([50 + 50 * n * queries.documents // max(queries.words, 1) for n in block.column("words").to_pylist()], np.int64)
    docs = np.repeat(np.arange(len(block)), pc.list_value_length(block.column("terms")).to_numpy())
    impacts = 1_000_000_000 * counts // (1000 * counts + 20 * length[docs])
    order = np.lexsort((-impacts, terms))
    return _Lists(docs[order], impacts[order], np.searchsorted(terms[order], np.arange(len(queries.weights) + 1)))


def best_documents(terms: np.ndarray, weights: np.ndarray, lists: _Lists, places: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest scores above 0, and the scores.

    Equal scores go by ``places``, which orders the documents.
    """
    at, ends, weights = lists.starts[terms], lists.starts[terms + 1], weights[terms]
    low = np.zeros(len(places), np.int64)
    seen = np.zeros((len(terms), len(places)), bool)
    depth = FIRST_READ
    while True:
        stop = np.minimum(at + depth, ends)
        for i in np.flatnonzero(at < stop):
            docs = lists.docs[at[i]:stop[i]]
            low[docs] += weights[i] * lists.impacts[at[i]:stop[i]]
            seen[i, docs] = True
        at, depth = stop, depth * 4
        unread = np.flatnonzero(at < ends)
        ahead = weights[unread] * lists.impacts[at[unread]]  # the most that each list may still add to a document
        bar = max(int(np.partition(low, -k)[-k]) if len(low) > k else 0, 1)
        if ahead.sum() < bar:
            break  # a document that has not turned up yet stays below the bar
    open_ = np.flatnonzero(low + ahead.sum() >= bar)
    open_ = open_[low[open_] + ahead @ ~seen[np.ix_(unread, open_)] >= bar]
    wanted = np.zeros(len(places), bool)
    wanted[open_] = True
    for i in unread:
        docs = lists.docs[at[i]:ends[i]]
        rest = np.flatnonzero(wanted[docs])
        low[docs[rest]] += weights[i] * lists.impacts[at[i] + rest]
    open_ = open_[np.lexsort((places[open_], -low[open_]))][:k]
    return open_, low[open_]


def _ranker(shared, k: int):
    """A function for mapInArrow: (query, id, score) of the best documents of each block."""

    def rank(batches):
        queries = shared.value

        def best(parts: list[pa.RecordBatch]):
            block = pa.Table.from_batches(parts).combine_chunks()
            lists, ids = _lists(block, queries), block.column("id").combine_chunks()
            places = np.empty(len(ids), np.int64)
            places[pc.sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(ids))
            for i, terms in enumerate(queries.terms):
                docs, scores = best_documents(terms, queries.weights, lists, places, k)
                if len(docs):
                    yield pa.RecordBatch.from_arrays([pa.array([i] * len(docs), pa.int32()), ids.take(pa.array(docs)), pa.array(scores)], ["query", "id", "score"])

        parts, size = [], 0
        for batch in batches:
            parts.append(batch)
            size += len(batch) + len(batch.column("terms").flatten())
            if size >= BLOCK_ENTRIES:
                yield from best(parts)
                parts, size = [], 0
        if parts:
            yield from best(parts)

    return rank


def _search_part(texts: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Search for a part of the queries, few enough for every task to hold."""
    spark = texts.sparkSession
    items = items.groupBy("item").agg(F.collect_list("text").alias("texts")).toArrow()
    names, found = items.column("item"), [_words(b" ".join(x or b"" for x in own)) for own in items.column("texts").to_pylist()]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
    id_type = texts.schema["id"].dataType.simpleString()
    index = stored(texts.mapInArrow(_indexer(spark.sparkContext.broadcast(vocabulary)), f"id {id_type}, words long, terms array<int>, counts array<int>"), "index")
    documents, words = index.agg(F.count_if(F.col("words") > 0), F.coalesce(F.sum("words"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    # One row for each word of these queries.
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow().to_pandas().itertuples(index=False):
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    queries = _Queries([np.searchsorted(vocabulary, own) for own in found], weights, documents, words)
    best = index.mapInArrow(_ranker(spark.sparkContext.broadcast(queries), k), f"query int, id {id_type}, score long")

    def first(rows: DataFrame, *by) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "id"))).where(F.col("rank") <= k)

    best = first(first(best.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS))), "query", "salt"), "query")
    items = spark.createDataFrame(pa.table({"query": pa.array(range(len(names)), pa.int32()), "item": names}))
    return best.join(F.broadcast(items), "query").select("item", "rank", "id", "score")


def search(docs: DataFrame, items: DataFrame, k: int, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item, rank, id, score): the ``k`` best documents for each item, from rank 1.

    Words are runs of ASCII letters, digits and characters beyond ASCII, A-Z in
    lower case. Rare words weigh more, and a word counts for less in a long
    document and with each repetition. Scores are exact whole numbers; equal ones
    go by ascending id. Documents without a word of the item have no rank. Null
    texts have no words. Rows of ``items`` with the same id are one item, also
    those without an id.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / QUERY_BYTES))
    found = [_search_part(texts, items.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part), k) for part in range(parts)]
    if parts > 1:
        found = [stored(part, "search") for part in found]
    return reduce(DataFrame.unionAll, found).select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
