"""Spelling variants: words that differ by one inserted, deleted or replaced letter.

Two such words share the first half of one of them or its second half. So words are dealt to tasks by their halves,
and each task indexes its words: a suffix array of the delimited words and, from it, an FM-index. A search first matches the
half that must be exact, then extends the match letter by letter across the other half and lets one error
in. At every step it knows the matches as an interval of suffix ranks, which one more letter narrows by two
look-ups. Where the second half is the exact one, words are indexed and searched from their end, so matches
grow in both directions.

All searches of a task advance together as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_dir

BLOCK_WORDS = 50_000
SEARCHES = 5_000
RUN = r"[A-Za-z\u00C0-\u00FF]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GROUPS = 0x110000  # codes from here on are no letters; they tell the groups of words in an index apart


def spell(words: list[str], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words, each led by its group, and the sizes of the words with it."""
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return np.insert(letters, np.cumsum(sizes) - sizes, GROUPS + groups), sizes + 1


class WordIndex:
    """An FM-index over distinct words of one or more groups, searched from their first letter on."""

    def __init__(self, letters: np.ndarray, sizes: np.ndarray):
        self.alphabet, codes = np.unique(letters, return_inverse=True)
        ends = np.cumsum(sizes + 1) - 1
        # words stand reversed and each ends in a delimiter, so a match grows to the front of the text
        text = np.zeros(int(sizes.sum()) + len(sizes), np.int64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        text[ends[owner] - 1 - (np.arange(len(letters)) - (np.cumsum(sizes) - sizes)[owner])] = codes + 1
        order = _suffix_array(text, ends)
        self.width = len(text) + 1
        self.before = text[order - 1]
        self.ranks = np.sort(self.before * self.width + np.arange(len(text)))
        self.starts = np.flatnonzero(self.before == 0)
        self.word_at = np.searchsorted(ends, order[self.starts])
        self.n_words = len(sizes)

    def codes(self, letters: np.ndarray) -> np.ndarray:
        """Numbers of the letters from 1; letters that no word has get one that never matches."""
        at = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == letters, at, len(self.alphabet)) + 1

    def extend(self, low: np.ndarray, high: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of matches that go on with ``code``; where there are none, the interval is empty."""
        return np.searchsorted(self.ranks, code * self.width + low), np.searchsorted(self.ranks, code * self.width + high)

    def following(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each interval's number with every letter that follows it in some word."""
        row = np.repeat(np.arange(len(low)), high - low)
        found = np.unique(row * (len(self.alphabet) + 2) + self.before[_places(low, high - low)])
        row, code = np.divmod(found, len(self.alphabet) + 2)
        return row[code > 0], code[code > 0]

    def whole(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The number of the word that each interval spells in full, or -1."""
        at = np.searchsorted(self.starts, low)
        return np.where(np.append(self.starts, self.width)[at] < high, np.append(self.word_at, -1)[at], -1)


def _places(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The ``n[i]`` numbers from ``first[i]`` on, for all i in turn."""
    return np.arange(int(n.sum())) + np.repeat(first - (np.cumsum(n) - n), n)


def _suffix_array(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places of all suffixes in sorted order, by doubling the compared length. Delimiters sort first, by place."""
    rank = text + len(ends)
    rank[ends] = np.arange(len(ends))
    step = 1
    while True:
        later = np.zeros(len(rank), np.int64)
        later[:-step] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + later
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.append(False, key[order[1:]] != key[order[:-1]]))
        if rank[order[-1]] == len(order) - 1:
            return order
        step *= 2


def search(index: WordIndex, letters: np.ndarray, sizes: np.ndarray, exact: np.ndarray, inner: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (number of a search, number of an indexed word) that differ by one error behind the first ``exact`` letters.

    Each pair comes once: an error within a run of equal letters is tried at the first place only. Without
    ``inner``, errors that could as well lie in front of the border are left to the search from the other end.
    """
    first = np.cumsum(sizes) - sizes
    letters = np.append(index.codes(letters), 0)
    low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), index.n_words)
    live = np.arange(len(sizes))
    wrong = [np.zeros(0, np.int64)] * 4  # search, its next letter, and the interval of matches with one error
    out = [(wrong[0], wrong[0])]
    at = 0
    while len(live) or len(wrong[0]):
        a, b = index.extend(wrong[2], wrong[3], letters[first[wrong[0]] + wrong[1]])
        wrong = [x[a < b] for x in (wrong[0], wrong[1] + 1, a, b)]
        now = live[exact[live] <= at]
        if len(now):
            here = np.where(at < sizes[now], letters[first[now] + np.minimum(at, sizes[now] - 1)], 0)
            border = exact[now] == at
            last = np.where(border & inner, -1, letters[first[now] + at - 1])
            spans, span = np.unique(low[now] * index.width + high[now], return_inverse=True)
            row, code = index.following(*np.divmod(spans, index.width))
            a, b = index.extend(*[x[row] for x in np.divmod(spans, index.width)], code)
            n = np.bincount(row, minlength=len(spans))
            who = np.repeat(np.arange(len(now)), n[span])
            way = _places((np.cumsum(n) - n)[span], n[span])
            replaced = (code[way] != here[who]) & (here[who] > 0)
            inserted = (code[way] != last[who]) & (inner | ~border[who])
            deleted = (here > 0) & (here != last)
            wrong = [np.concatenate(x) for x in zip(
                wrong,
                (now[who[replaced]], np.full(int(replaced.sum()), at + 1), a[way[replaced]], b[way[replaced]]),
                (now[who[inserted]], np.full(int(inserted.sum()), at), a[way[inserted]], b[way[inserted]]),
                (now[deleted], np.full(int(deleted.sum()), at + 1), low[now[deleted]], high[now[deleted]]))]
        done = wrong[1] == sizes[wrong[0]]
        hit = index.whole(wrong[2][done], wrong[3][done])
        out.append((wrong[0][done][hit >= 0], hit[hit >= 0]))
        wrong = [x[~done] for x in wrong]
        live = live[at < sizes[live]]
        low[live], high[live] = index.extend(low[live], high[live], letters[first[live] + at])
        live = live[low[live] < high[live]]
        at += 1
    return tuple(np.concatenate(x) for x in zip(*out))


def words_of(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of Latin letters in the texts, with A-Z in lower case. Null texts have none."""
    runs = docs.select(F.col("doc_id"), F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(RUN), F.lit(0))).alias("run"))
    return runs.select("doc_id", F.when(F.col("run").rlike("[A-Z]"), F.translate("run", UPPER, LOWER)).otherwise(F.col("run")).alias("word"))


def _halves(words: DataFrame) -> DataFrame:
    """Each word under every half that it may share with a near word, from the front and from the back.

    Rows: group, cell, back, exact, word, n, holds, asks. Words search in the group of their own half (``asks``) and can be found
    (``holds``) by words one letter longer or shorter too. A group of more than BLOCK_WORDS words is dealt over a grid of
    cells, in which each part of it meets every other.
    """
    size = F.length("word")
    back = words.withColumn("back", F.explode(F.array(F.lit(False), F.lit(True))))

    def half(n: F.Column) -> F.Column:
        return F.floor((n + F.col("back").cast("int")) / 2).cast("int")

    rows = back.withColumn("exact", F.explode(F.array_distinct(F.array(half(size - 1), half(size), half(size + 1))))).withColumn(
        "own", F.col("exact") == half(size)).withColumn("word", F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word")))
    rows = rows.withColumn("group", F.xxhash64("back", "exact", F.expr("left(word, exact)")))
    large = rows.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("parts")).where("parts > 1")
    rows = rows.join(large, "group", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", F.expr("pmod(hash(word), parts)"))
    rows = rows.withColumn("way", F.explode(F.expr("sequence(0L, 2 * parts - 1)"))).where("way != part + parts")
    return rows.select("group", F.expr("if(way < parts, part * parts + way, (way - parts) * parts + part)").alias("cell"), "back", "exact", "word", "n",
                       F.expr("way < parts").alias("holds"), F.expr("own and (way >= parts or way = part)").alias("asks")).where("holds or asks")


def _searched(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The near pairs of whole cells."""
    cell = np.unique(np.stack([batch.column(c).to_numpy() for c in ("group", "cell")]), axis=1, return_inverse=True)[1].ravel()
    flag = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in ("holds", "asks", "back", "exact")}
    names, n = batch.column("word"), batch.column("n")
    held = np.flatnonzero(flag["holds"])
    index = WordIndex(*spell(names.take(pa.array(held)).to_pylist(), cell[held])) if len(held) else None
    for inner in (True, False) if index else ():
        asking = np.flatnonzero(flag["asks"] & (flag["back"] != inner))
        for i in range(0, len(asking), SEARCHES):
            some = asking[i:i + SEARCHES]
            who, hit = search(index, *spell(names.take(pa.array(some)).to_pylist(), cell[some]), flag["exact"][some] + 1, inner)
            who, hit = pa.array(some[who]), pa.array(held[hit])
            yield pa.RecordBatch.from_arrays([batch.column("back").take(who), names.take(who), names.take(hit), n.take(hit)], ["back", "word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every pair of distinct ``words`` (word, n) that differ by one letter, in both orders."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            waiting = pa.Table.from_batches([batch] if waiting is None else [*waiting.to_batches(), batch])
            if waiting.num_rows >= BLOCK_WORDS:
                groups, cells = waiting["group"].to_numpy(), waiting["cell"].to_numpy()
                same = np.flatnonzero((groups[1:] != groups[:-1]) | (cells[1:] != cells[:-1]))
                if len(same):
                    cut = int(same[-1]) + 1
                    yield from _searched(waiting.slice(0, cut).combine_chunks().to_batches()[0])
                    waiting = waiting.slice(cut)
        if waiting is not None and waiting.num_rows:
            yield from _searched(waiting.combine_chunks().to_batches()[0])

    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = _halves(words).repartition(parts, "group", "cell").sortWithinPartitions("group", "cell")
    found = dealt.mapInArrow(work, "back boolean, word string, near string, near_n long")
    turned = [F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")]
    return found.select(*turned, "near_n")


def spelling_variants(words: DataFrame, letters: int = 7, times: int = 2, ratio: int = 10) -> DataFrame:
    """Groups rare spellings under the frequent word they differ from by one letter.

    Takes one row for each occurrence of a ``word``; other columns are ignored. Words with at least ``letters`` letters and ``times``
    occurrences are compared. Returns one row for each: word, n (occurrences), n_near (words one letter away), form (the most
    frequent of these if it is at least ``ratio`` times as frequent as the word, of several the first in code-point order; else null),
    form_n and root (the last word that is reached from form to form; the word itself without a form). Null words are ignored, repeated
    rows count as occurrences, and an empty table gives an empty result. Halves need at least two letters, so ``letters`` must be 4 or more.
    """
    shared_dir(words.sparkSession)
    known = words.select(F.col("word").cast("string")).where(F.length("word") >= letters).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= times).checkpoint()
    near = near_words(known).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    best_n = -F.col("best.less")
    found = known.join(near, "word", "left").withColumn("form_n", F.when(best_n >= ratio * F.col("n"), best_n)).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "form_n").checkpoint()

    # each round doubles the way to the root; a form is ratio times as frequent as its word, so ways are short
    ways = found.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = ways.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        ways = longer.drop("moved")
        if longer.where("moved").isEmpty():
            break
    return found.join(ways, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
