"""Grouping spelling variants: every word with the far more frequent word that it is an edit away from.

Words meet through a dictionary of trie nodes.  A word's beginnings are nodes of
a forward trie and its endings nodes of a reversed one, each numbered by 64 bits.
Leaving out the letter at one position gives a pair of nodes, the beginning
before it and the ending after it:

* two words with the same pair differ in the letter left out;
* a word that reads the same pair without a gap lacks that letter.

A pair holds at most one word per letter of the alphabet, so no group grows with
the vocabulary.  Each word takes its count of neighbours and the most frequent
one from its groups; pairs of words are never listed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.llm.scratch import Scratch
from churnwatch.llm.words import bounded, mix

LETTERS = "A-Za-zÀ-ÿ"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_COUNTED_AT_ONCE = 300_000
_WHOLE, _GAP, _LAST_GAP = 0, 1, 2


def _counted(min_length: int) -> Callable:
    """Words with their occurrences, summed as far as a task's memory allows."""
    import re

    run_of_letters = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in bounded(batches):
            for text in batch.column(0).cast(pa.large_binary()).to_pylist():
                if text:
                    # Of bytes, only A-Z have a lower case.
                    counts.update(run_of_letters.findall(text.lower().decode()))
            if len(counts) > _COUNTED_AT_ONCE:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    return run


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = 6) -> DataFrame:
    """(word, n) of all runs of ``min_length`` letters or more, A-Z lower-cased; a null text has none."""
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_counted(min_length), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _nodes(letters: np.ndarray, lengths: np.ndarray, starts: np.ndarray, step: int) -> np.ndarray:
    """Trie node numbers of every word, from its root on; ``starts`` are the words' first letters and ``step`` the direction."""
    nodes = np.zeros(len(letters) + len(lengths), np.uint64)
    roots = starts + np.arange(len(lengths)) + (lengths if step < 0 else 0)
    first = starts + (lengths - 1 if step < 0 else 0)
    left = np.arange(len(lengths))
    for depth in range(int(lengths.max(initial=0))):
        left = left[lengths[left] > depth]
        at = roots[left] + step * depth
        nodes[at + step] = mix(nodes[at] + (letters[first[left] + step * depth] + np.uint64(1)) * _STEP)
    return nodes


def node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word (number, word) its pairs of trie nodes: around every letter, and between the letters."""
    for batch in bounded(batches, 1 << 18):
        words = batch.column(1).to_pylist()
        lengths = np.array([len(w) for w in words], np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        starts = np.cumsum(lengths) - lengths
        forward, backward = (_nodes(letters, lengths, starts, step) for step in (1, -1))
        word_of = np.repeat(np.arange(len(words)), lengths)
        node = np.arange(len(letters)) + word_of
        # Without one letter of several equal ones in a row, a word reads the same: the last of them stands for all.
        last = np.ones(len(letters), bool)
        last[:-1] = (letters[1:] != letters[:-1]) | (word_of[1:] != word_of[:-1])
        number = batch.column(0).to_numpy()
        columns = [np.concatenate((forward[node], forward)).view(np.int64),
                   np.concatenate((backward[node + 1], backward)).view(np.int64),
                   np.concatenate((number[word_of], np.repeat(number, lengths + 1))),
                   np.concatenate((np.where(last, _LAST_GAP, _GAP), np.full(len(forward), _WHOLE))).astype(np.int8)]
        for lo in range(0, len(columns[0]), 1 << 18):
            yield pa.RecordBatch.from_arrays([pa.array(c[lo: lo + (1 << 18)]) for c in columns], ["before", "after", "number", "kind"])


def _neighbours(numbered: DataFrame) -> DataFrame:
    """(number, n_near, best): how many words are one edit away, and the smallest number among them."""
    pairs = numbered.select("number", "word").mapInArrow(node_pairs, "before long, after long, number long, kind byte")
    ranked = Window.partitionBy("before", "after").orderBy("number")
    whole = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def members(kinds: str):
        return F.count(F.when(F.expr(kinds), 1)).over(whole)

    met = pairs.select("number", "kind", F.first("number").over(whole).alias("least"), F.lead("number").over(ranked).alias("next"),
                       members(f"kind <> {_WHOLE}").alias("gaps"), members(f"kind = {_LAST_GAP}").alias("longer"),
                       members(f"kind = {_WHOLE}").alias("shorter"))
    near = (F.when(F.col("kind") == _WHOLE, F.col("longer"))
            .when(F.col("kind") == _LAST_GAP, F.col("gaps") - 1 + F.col("shorter")).otherwise(F.col("gaps") - 1))
    best = F.when(F.col("number") == F.col("least"), F.col("next")).otherwise(F.col("least"))
    return (met.where("gaps + shorter > 1").groupBy("number")
            .agg(F.sum(near).alias("n_near"), F.min(best).alias("best")))


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """(number, root) by following every word's form to the end, twice as far with each pass."""
    reached = scratch.save(forms.select("number", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("number").alias("root"), F.col("root").alias("next"))
        moved = scratch.save(reached.join(onward, "root", "left").select("number", F.coalesce("next", "root").alias("root"),
                                                                         F.col("next").isNotNull().alias("moved")))
        if moved.where("moved").isEmpty():
            return moved.select("number", "root")
        reached = moved.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5,
                      dominance: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word in the texts.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, A-Z lower-cased,
    with ``min_length`` letters or more that occur ``min_count`` times or more.
    ``n`` counts occurrences and ``n_near`` the words that differ by exactly one
    inserted, deleted or replaced letter.  ``form`` is the most frequent of
    these, ties to the smallest word, if it occurs ``dominance`` times as often or
    more.  ``root`` is where the chain of forms ends, the word itself without one.

    Null and empty texts have no words, and repeated rows count each time.  An
    empty table gives no rows.  Other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "spelling")
    counted = word_counts(docs, text_col, min_length).where(F.col("n") >= min_count)
    # The more frequent a word, the smaller its number; ties go by code point.
    numbered = scratch.save(counted.orderBy(F.desc("n"), "word").withColumn("number", F.monotonically_increasing_id()))
    near = scratch.save(_neighbours(numbered))
    named = numbered.select(F.col("number").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    words = numbered.join(near, "number", "left").join(named, "best", "left")
    follows = F.col("form_n") >= dominance * F.col("n")
    words = scratch.save(words.select("number", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                      *[F.when(follows, F.col(c)).alias(c) for c in ("best", "form", "form_n")]))
    roots = _roots(words.where("best is not null").select("number", F.col("best").alias("form")), scratch)
    names = numbered.select(F.col("number").alias("root"), F.col("word").alias("root_word"))
    roots = roots.join(names, "root").select("number", "root_word")
    return words.join(roots, "number", "left").select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
