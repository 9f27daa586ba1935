"""Remove lines that repeat, exactly or nearly, across documents.

Lines are compared as word sequences, A-Z in lower case and without
punctuation; in scripts without spaces each character is a word. An edit of one
word changes at most three runs of three words, so near copies share some of
their runs. If every line takes its runs in one common order, rare ones first
and those of often quoted passages last, two near copies have one in common among the first few of each: lines meet
there, and none is missed. Those that meet are compared by the edit
distance of their words. Of each group of linked lines the first occurrence
stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import arrays
from ledgerline.llm.linking import linked_groups
from ledgerline.llm.postings import PACK_KEYS, shared_keys
from ledgerline.llm.storage import stored

PARITY = [f"parity{i}" for i in range(4)]

#: Lines of at least so many words have more parities, so many times 64: 256 are too few to tell them apart.
LONG, WIDE = 200, 16

#: A run is common if it is at least one in so many; so no more than this have to be known.
COMMON_RUNS = 1 << 20

#: Words are told apart by this many codes, each of which is a character of UTF-16.
CODES, FIRST_CODE = 50_000, 0x100


def _edits(words, percent: int):
    """The most edits between near copies of which the longer one has ``words`` words."""
    return words * (100 - percent) // 100


def _parities(words: np.ndarray, sizes: np.ndarray, width: int = len(PARITY)) -> np.ndarray:
    """64 bits times ``width`` for each line; every word flips one, so an edit changes at most two.

    A word's first, second and third place in a line flip different bits, so that
    repeats do not cancel out.
    """
    line_of = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((words, line_of))
    words, line_of = words[order], line_of[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (line_of[1:] != line_of[:-1])
    firsts = np.flatnonzero(new)
    repeat = np.arange(len(words)) - np.repeat(firsts, np.diff(np.append(firsts, len(words))))
    words = arrays.mix(words + repeat.astype(np.uint64))
    parities = np.zeros(len(sizes) * width, np.uint64)
    np.bitwise_xor.at(parities, line_of * width + (words >> np.uint64(32)).astype(np.int64) * width // (1 << 32), np.uint64(1) << (words & np.uint64(63)))
    return parities.reshape(-1, width)


def _coded(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The items of a batch, their numbers of words, and all words one after the other."""
    data, offsets = arrays.binary_column(batch, "coded")
    return batch.column("item").to_numpy().view(np.uint64), np.diff(offsets) // 2, arrays.mix(data.view("<u2").astype(np.uint64) + np.uint64(1))


def _lost(sizes: np.ndarray, n: int, percent: int) -> np.ndarray:
    """The most n-word runs of a line that can be missing in a near copy.

    An edit breaks up to n runs, but a word that only the copy has breaks one less.
    """
    return np.max([n * _edits(sizes + more, percent) - more for more in range(n)], axis=0)


def _run_lengths(percent: int) -> list[tuple[int, int, int]]:
    """(n, shortest, longest): the lines that meet by runs of n words.

    Long runs are rarer, but a short line may lose all of them. Lines around the
    limit meet by both kinds.
    """
    sizes = np.arange(1, 1000)
    kinds, most = [], 1 << 31
    for n in (3, 2, 1):
        failing = sizes[(sizes - n + 1 <= _lost(sizes, n, percent)) & (sizes >= n)]
        least = int(failing.max(initial=n - 1)) + 1
        if least < 900:
            kinds.append((n, least, most))
            most = (least - 1) * 100 // percent + 1
        if least == 1:
            break
    return kinds


def _inside(sizes: np.ndarray, n: int, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which n-word runs of all words are in a single line, a chosen one, and the lines of these."""
    line_of = np.repeat(np.arange(len(sizes)), sizes)
    inside = (line_of[n - 1:] == line_of[:len(line_of) - n + 1]) & chosen[line_of[n - 1:]]
    return inside, line_of[n - 1:][inside]


def _counter(percent: int):
    """A function for mapInArrow: (key, n), how often each code of a word occurs, and each word run that comes up again soon.

    Runs have negative keys.
    """
    kinds = _run_lengths(percent)

    def counted(keys, n):
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(n, pa.int64())], ["key", "n"])

    def repeated(parts):
        runs, n = np.unique(np.concatenate(parts), return_counts=True)
        return counted((runs[n > 2] | np.uint64(1 << 63)).view(np.int64), n[n > 2])

    def count(batches):
        codes, parts, size = np.zeros(1 << 16, np.int64), [], 0
        for batch in batches:
            codes += np.bincount(arrays.binary_column(batch, "coded")[0].view("<u2"), minlength=1 << 16)
            _, sizes, words = _coded(batch)
            for n, least, most in kinds:
                if len(words) >= n:
                    parts.append(arrays.ngrams(words, n)[_inside(sizes, n, (sizes >= least) & (sizes <= most))[0]])
                    size += len(parts[-1])
            if size >= PACK_KEYS:
                yield repeated(parts)
                parts, size = [], 0
        if size:
            yield repeated(parts)
        yield counted(np.flatnonzero(codes), codes[codes > 0])

    return count


def _meeting_grams(percent: int, keys: np.ndarray, counts: np.ndarray):
    """A function from a batch of lines to the first word runs of each: near copies have one of them in common.

    Common runs, which ``keys`` has with their ``counts``, come last. Others go by the counts of
    their words' codes. If a near copy can miss m of a line's runs, the first
    common one is among the first m + 1 of both.
    """
    kinds = _run_lengths(percent)
    rarity = np.zeros(1 << 16, np.uint64)
    rarity[keys[keys >= 0]] = np.minimum(np.log2(counts[keys >= 0]) * 4, 170)
    common = keys[keys < 0].view(np.uint64)
    order = np.argsort(common)
    common, late = common[order], (512 + np.minimum(np.log2(counts[keys < 0][order]) * 12, 511)).astype(np.uint64)

    def runs(n, sizes, words, ranks, chosen):
        inside, line_of = _inside(sizes, n, chosen)
        rank, grams = sum(ranks[i:len(ranks) - n + 1 + i] for i in range(n))[inside], arrays.ngrams(words, n)[inside]
        if len(common):
            key = grams | np.uint64(1 << 63)
            at = np.minimum(np.searchsorted(common, key), len(common) - 1)
            rank = np.where(common[at] == key, late[at], rank)
        grams = rank << np.uint64(54) | grams >> np.uint64(10)
        order = np.lexsort((grams, line_of))
        grams, line_of = grams[order], line_of[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (line_of[1:] != line_of[:-1])
        grams, line_of = grams[new], line_of[new]
        first = np.arange(len(grams)) - np.searchsorted(line_of, line_of) <= _lost(sizes, n, percent)[line_of]
        # The order of runs must not crowd the lowest hashes, by which tasks part them.
        return line_of[first], arrays.mix(grams[first] + np.uint64(n))

    def grams_of(batch):
        items, sizes, words = _coded(batch)
        ranks = rarity[arrays.binary_column(batch, "coded")[0].view("<u2")]
        found = [runs(n, sizes, words, ranks, (sizes >= least) & (sizes <= most)) for n, least, most in kinds if len(words) >= n]
        return items, *(np.concatenate(x) for x in zip(*found))

    return grams_of


def _traits(batches):
    """For mapInArrow: the number of words and the parities of each line; ``wide`` is empty for short ones."""
    for batch in batches:
        items, sizes, words = _coded(batch)
        if len(items):
            parities = _parities(words, sizes).view(np.int64)
            long = sizes >= LONG
            wide = _parities(words[np.repeat(long, sizes)], sizes[long], WIDE).view(np.int64)
            wide = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(long * WIDE)), pa.int32()), pa.array(wide.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(sizes, pa.int32()), *map(pa.array, parities.T.copy()), wide], ["item", "words", *PARITY, "wide"])


def _line_finder(min_words: int, min_letters: int, coded: bool):
    """A function for mapInArrow: one row for each line of at least ``min_words`` words or ``min_letters`` letters.

    ``coded`` adds two bytes for each word, a hash that can stand for a character.
    """

    def find(batches):
        for batch, data, offsets in arrays.slices(batches, "text"):
            words = arrays.find_words(data, offsets, arrays.ALPHANUMERIC, arrays.unspaced(data))
            breaks = np.flatnonzero(data == 10)
            # Lines start where texts do and after each break; an empty text has one, too.
            text_of = np.concatenate([np.arange(batch.num_rows), np.searchsorted(offsets, breaks, side="right") - 1])
            starts = np.concatenate([offsets[:-1], breaks + 1])
            order = np.lexsort((starts, text_of))
            starts, text_of = starts[order], text_of[order]
            number = np.arange(len(starts)) - np.searchsorted(text_of, text_of)
            first = np.searchsorted(words.starts, starts)
            sizes = np.diff(np.append(first, len(words.starts)))
            letters = np.concatenate([[0], np.cumsum(arrays.ALPHANUMERIC[data] & (data & 0xC0 != 0x80))])
            letters = np.diff(np.append(letters[starts], letters[-1]))
            long = np.flatnonzero((sizes > 0) & ((sizes >= min_words) | (letters >= min_letters)))
            if not len(long):
                continue
            first, sizes = first[long], sizes[long]
            inside = np.repeat(first - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
            kept, at = words.hashes[inside], np.concatenate([[0], np.cumsum(sizes)[:-1]])
            place = (np.arange(len(kept)) - np.repeat(at, sizes)).astype(np.uint64)
            names = arrays.mix(np.add.reduceat(arrays.mix(kept + place * np.uint64(0x9E3779B97F4A7C15)), at))
            rows = batch.select(["id", "text_key"]).take(pa.array(text_of[long]))
            found = [*rows.columns, pa.array(number[long], pa.int32()), pa.array(names.view(np.int64))]
            if coded:
                codes = (FIRST_CODE + (kept >> np.uint64(40)) % np.uint64(CODES)).astype("<u2")
                found.append(arrays.as_binary([codes[a:a + n] for a, n in zip(at, sizes)]))
            yield pa.RecordBatch.from_arrays(found, ["id", "text_key", "number", "item", "coded"][:len(found)])

    return find


def drop_repeated_lines(docs: DataFrame, min_words: int = 5, percent: int = 80, min_letters: int = 10,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with shortened texts, and ``removed_lines``.

    Lines link when their edit distance in words is at most what ``percent``
    leaves of the longer one. The first occurrence by id and line number stays
    in its text; other lines of its group go, also within one text. Lines with
    fewer than ``min_words`` words and ``min_letters`` letters or digits stay. A null text stays null. Rows with the
    same id and text count as one document: all of them keep the same lines.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).cast("binary").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, text_key long, number int, item long"
    lines = stored(texts.mapInArrow(_line_finder(min_words, min_letters, False), schema), "lines")
    place = F.struct("id", "text_key", "number")
    coded = texts.mapInArrow(_line_finder(min_words, min_letters, True), f"{schema}, coded binary")
    items = stored(coded.groupBy("item").agg(F.min(F.struct(place.alias("first"), "coded")).alias("line")).select("item", "line.*"), "items")
    total = items.agg(F.sum(F.octet_length("coded") / 2 * (3 - 3 * percent / 100) + 1)).first()[0] or 0  # about the word runs to compare
    counts = items.select("item", "coded").mapInArrow(_counter(percent), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    counts = counts.where((F.col("key") >= 0) | (F.col("n") > max(8, int(total) // COMMON_RUNS))).toArrow()  # codes and common runs, both of a bounded number
    grams_of = _meeting_grams(percent, *(counts.column(c).to_numpy() for c in ("key", "n")))
    tiles = stored(shared_keys(items.select("item", "coded"), grams_of, int(total)), "tiles")
    compared = items.join(tiles.select("item").distinct(), "item", "left_semi").select("item", "coded")
    traits = stored(compared.mapInArrow(_traits, "item long, words int, " + ", ".join(f"{name} long" for name in PARITY) + ", wide array<long>"), "traits")

    def may_link(left: str, right: str) -> Column:
        most = f"greatest({left}.words, {right}.words) * {100 - percent} div 100"
        flipped = " + ".join(f"bit_count({left}.{name} ^ {right}.{name})" for name in PARITY)
        wide = " + ".join(f"bit_count({left}.wide[{i}] ^ {right}.wide[{i}])" for i in range(WIDE))
        apart = f"abs({left}.words - {right}.words)"  # so many edits change the number of words, and one bit each
        return F.expr(f"{apart} <= {most} AND {flipped} + {apart} <= 2 * ({most}) "
                      f"AND (least({left}.words, {right}.words) < {LONG} OR {wide} + {apart} <= 2 * ({most}))")

    def verify(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct()
        words = stored(items.join(wanted, "item").select("item", F.decode("coded", "UTF-16LE").alias("coded")), "line_words")
        both = (pairs.join(words.select(F.col("item").alias("a"), F.col("coded").alias("left")), "a")
                .join(words.select(F.col("item").alias("b"), F.col("coded").alias("right")), "b")
                .withColumn("most", F.floor(F.greatest(F.length("left"), F.length("right")) * (100 - percent) / 100).cast("int")))
        return both.where("levenshtein(left, right, most) >= 0").select("a", "b")

    groups = linked_groups(tiles, traits, may_link, verify, "words", percent)
    placed = items.select("item", "first").join(groups, "item", "left").withColumn("leader", F.coalesce("leader", "item"))
    kept = placed.groupBy("leader").agg(F.min("first").alias("kept"))
    kept = stored(placed.join(kept, "leader").select("item", "kept"), "kept_lines", instead_of=items)
    gone = (lines.select("id", "text_key", "number", "item").join(kept, "item").where(~place.eqNullSafe(F.col("kept")))
            .groupBy(F.col("id").alias("gone_id"), F.col("text_key").alias("gone_key")).agg(F.collect_set("number").alias("gone")))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c != text_col], F.lit(0).alias("_")).alias("row"),
                       F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    rows = rows.join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("text_key") == F.col("gone_key")), "left").select("row", "text", "gone")
    # Lines are looked up by their numbers, so that the time does not grow with the square of these.
    rows = rows.withColumn("parts", F.when(F.col("gone").isNotNull(), F.split("text", "\n", -1)))
    left = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "gone")
    rest = rows.select("row", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.col("parts")[i]), "\n")).alias("text"),
                       F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("removed_lines"))
    return rest.select(*[F.col("text") if c == text_col else F.col("row")[c].alias(c) for c in docs.columns], "removed_lines").withColumnRenamed("text", text_col)
