"""Groups spelling variants: words of a corpus that differ by one character.

Of two words one character apart, either the first half or the second half of
the shorter one is the same in both. Words are brought together by such halves,
in blocks of bounded size. Each block holds its words, with a delimiter before
each, in an FM-index: the sorted suffixes of the joined text, of which only the
character before each suffix is kept. A pattern's matches are one interval of
suffix ranks, which each further character narrows. The search matches a half
exactly and then goes on across the other half, where it allows one error.
Blocks for second halves hold the words in reverse, so that a half always comes
first and one search serves both directions.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasksmith.llm.shared import read, staged, utf8

RUN = re.compile("[A-Za-zÀ-ÿ]+")
# One of so many words loses a character, which stands for the typing errors of a living corpus.
THINNED = 97
SHORTEST = 5
RAREST = 3
# How much more frequent a word must be to count as the form of another.
MARGIN = 2
# Words in the index of one task.
BLOCK = 50_000
# Distinct words that a task counts before it passes them on.
COUNTED = 500_000


def thinned(word: str, start: int) -> str:
    """The word, without one character if its checksum, continued from ``start``, says so."""
    drawn = zlib.crc32(word.encode(), start)
    if drawn % THINNED:
        return word
    at = drawn % len(word)
    return word[:at] + word[at + 1:]


def word_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = SHORTEST,
                rarest: int = RAREST) -> DataFrame:
    """(``word``, ``n``) for every word of the texts that is long and frequent enough.

    Words are runs of letters, with A to Z in lower case. A null text has none and a null key counts as empty text.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()

        def table() -> pd.DataFrame:
            return pd.DataFrame({"word": pd.Series(counts.keys(), dtype=object), "n": pd.Series(counts.values(), dtype="int64")})

        for batch in batches:
            for doc, body in zip(batch["doc"], batch["body"]):
                start = zlib.crc32(f"{doc}:".encode())
                # Bytes change case for A to Z only.
                runs = RUN.finditer(body.lower().decode())
                for run, n in Counter(map(itemgetter(0), runs)).items():
                    word = thinned(run, start)
                    if len(word) >= shortest:
                        counts[word] += n
                if len(counts) > COUNTED:
                    yield table()
                    counts.clear()
        yield table()

    rows = docs.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("doc"), utf8(F.col(text)).alias("body"))
    return rows.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest)


class SuffixIndex:
    """FM-index over distinct words, searched for many patterns at once.

    Words are stored backwards, each behind a delimiter, so that a pattern which
    grows at the front of the text follows a word from its first character on.
    The index is one sorted array of (letter, rank of the suffix after it);
    bisection in it gives the ranks that remain once a letter is put in front.
    """

    def __init__(self, words: list[str]):
        self.letters, text = np.unique(_points("".join("\0" + w[::-1] for w in words)), return_inverse=True)
        self.size = size = len(text)
        starts = np.flatnonzero(text == 0)
        # Each delimiter has a rank of its own, so no comparison goes on into the next word.
        rank = text + len(starts)
        rank[starts] = np.arange(len(starts))
        step, distinct = 1, 0
        while distinct < size:
            pairs, rank = np.unique(rank * (size + len(starts) + len(self.letters)) + np.roll(rank, -step), return_inverse=True)
            step, distinct = 2 * step, len(pairs)
        suffixes = rank.argsort()
        self.before = np.sort(text[suffixes - 1] * size + np.arange(size))
        self.words = np.searchsorted(starts, suffixes[self.before[:len(starts)]]) - 1

    def narrowed(self, letter, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes that start with a letter and go on with one ranked from ``low`` to ``high``."""
        return np.searchsorted(self.before, letter * self.size + low), np.searchsorted(self.before, letter * self.size + high)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


def one_error(index: SuffixIndex, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the word, number of the indexed word) for all that are one replaced or one further character apart.

    The first ``exact`` characters of a word have to match. A further character
    counts at the last place where it can stand, so each match is found once.
    """
    lengths = np.array([len(w) for w in words])
    ends = np.cumsum(lengths)
    points = _points("".join(words))
    letters = np.searchsorted(index.letters, points)
    # A letter that the index lacks matches nothing: its number lies beyond all others.
    letters[index.letters[np.minimum(letters, len(index.letters) - 1)] != points] = len(index.letters)
    letters = np.r_[letters, -1]
    begin = ends - lengths
    choices = np.arange(1, len(index.letters))
    # Searches without an error so far, and those that have had it: word, characters read, ranks.
    whole = np.arange(len(words)), np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), np.full(len(words), len(index.words))
    failed = tuple(np.zeros(0, np.int64) for _ in range(4))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while len(whole[0]) or len(failed[0]):
        word, read_, low, high = failed
        done = read_ == lengths[word]
        first, last = index.narrowed(0, low[done], high[done])
        hit = last > first
        found.append((word[done][hit], index.words[first[hit]]))
        failed = _advanced(index, letters, begin, tuple(a[~done] for a in failed))
        word, read_, low, high = whole
        branch = np.flatnonzero(read_ >= exact[word])
        if len(branch):
            at = np.repeat(branch, len(choices))
            letter = np.tile(choices, len(branch))
            ended = read_[at] == lengths[word[at]]
            other = ended | (letters[begin[word[at]] + read_[at]] != letter)
            at, letter, ended = at[other], letter[other], ended[other]
            first, last = index.narrowed(letter, low[at], high[at])
            live = last > first
            at, ended, first, last = at[live], ended[live], first[live], last[live]
            further = word[at], read_[at], first, last
            replaced = tuple(a[~ended] for a in (word[at], read_[at] + 1, first, last))
            failed = tuple(map(np.concatenate, zip(failed, further, replaced)))
        whole = _advanced(index, letters, begin, tuple(a[read_ < lengths[word]] for a in whole))
    return tuple(map(np.concatenate, zip(*found)))


def _advanced(index: SuffixIndex, letters: np.ndarray, begin: np.ndarray, searches: tuple) -> tuple:
    """The searches after one more character of their words, without those that match nothing."""
    word, read_, low, high = searches
    low, high = index.narrowed(letters[begin[word] + read_], low, high)
    live = high > low
    return word[live], read_[live] + 1, low[live], high[live]


def near_words(vocabulary: DataFrame, shortest: int = SHORTEST, block: int = BLOCK) -> DataFrame:
    """(``word``, ``n``, ``near``, ``near_n``) for every two words (``word``, ``n``) one character apart, in both orders.

    A half that more than ``block`` words share has its words dealt over several
    indexes, all of which are searched.
    """
    size = F.length("word")
    sides = vocabulary.select("word", "n", F.explode(F.array(size, size - 1)).alias("shorter")).where(F.col("shorter") >= shortest)
    front = F.floor(F.col("shorter") / 2).cast("int")
    halves = sides.select("word", "n", "shorter", F.explode(F.array(
        F.struct(F.lit(False).alias("backwards"), F.substring("word", F.lit(1), front).alias("half")),
        F.struct(F.lit(True).alias("backwards"), F.substring("word", front - F.col("shorter"), F.col("shorter") - front).alias("half"))))
        .alias("side")).select("word", "n", (size == F.col("shorter")).alias("asks"), F.col("side.backwards").alias("backwards"),
                               F.struct("side", "shorter").alias("half"))
    halves = staged(halves, "halves")
    large = halves.groupBy("half").count().where(F.col("count") > block).select("half", F.ceil(F.col("count") / block).alias("parts"))
    blocks = halves.count() // block + 1
    dealt = (halves.join(large, "half", "left").withColumn("own", F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1))))
             .withColumn("part", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))
                                           .otherwise(F.array("own"))))
             .select("word", "n", "asks", "backwards", (F.col("part") == F.col("own")).alias("indexed"), F.col("parts").isNotNull().alias("large"),
                     F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("half"), F.lit(blocks))).otherwise(F.xxhash64("half")).alias("block"), "part"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        backwards = bool(rows["backwards"].iloc[0])
        turn = -1 if backwards else 1
        indexed = rows[rows["indexed"]].drop_duplicates("word")
        asking = rows[rows["asks"]]
        if not len(indexed) or not len(asking):
            return pd.DataFrame(columns=["word", "n", "near", "near_n"])
        lengths = asking["word"].str.len().to_numpy()
        exact = lengths - lengths // 2 if backwards else lengths // 2
        a, b = one_error(SuffixIndex([w[::turn] for w in indexed["word"]]), [w[::turn] for w in asking["word"]], exact)
        pairs = pd.DataFrame({"word": asking["word"].to_numpy()[a], "n": asking["n"].to_numpy()[a],
                              "near": indexed["word"].to_numpy()[b], "near_n": indexed["n"].to_numpy()[b]})
        longer = pairs["near"].str.len() > pairs["word"].str.len()
        if backwards:
            # A further character within a run of equal ones may lie in either half; then the other side reports it.
            twice = [x and v.startswith(w[:len(w) // 2]) for x, w, v in zip(longer, pairs["word"], pairs["near"])]
            pairs, longer = pairs[~np.array(twice, bool)], longer[~np.array(twice, bool)]
        return pd.concat([pairs, pairs[longer].set_axis(["near", "near_n", "word", "n"], axis=1)])

    return dealt.groupBy("backwards", "large", "block", "part").applyInPandas(search, "word string, n long, near string, near_n long")


def with_forms(vocabulary: DataFrame, shortest: int = SHORTEST, margin: int = MARGIN, block: int = BLOCK) -> DataFrame:
    """Each word with the number of its near words, its form and its root.

    The form is the most frequent near word (of equals, the first in code-point
    order), if it is at least ``margin`` times as frequent as the word; else
    null. The root is where the forms of forms end, the word itself if it has none.
    """
    nearest = near_words(vocabulary, shortest, block).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form_n = -F.col("best.less")
    found = form_n >= margin * F.col("n")
    words = staged(vocabulary.join(nearest, "word", "left").select(
        "word", F.when(found, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(found, form_n).alias("form_n")), "forms")
    # Each form is more frequent than its word, so chains end. Every turn doubles the steps that a link covers.
    links = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = staged(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "roots")
        if links.where("moved").isEmpty():
            break
        links = links.select("word", "root")
    return words.join(links.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per frequent word of ``documents``: its near words, the form it may be a variant of, and where forms lead."""
    return with_forms(staged(word_counts(read(spark, root, "documents")), "words"))
