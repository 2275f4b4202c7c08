"""Spelling variants: rare words that are one edit away from a much more frequent one.

Words one edit apart are found by composing automata: the minimised acceptor of the vocabulary, a
transducer that makes exactly one edit, and the acceptor again accept just the pairs looked for. The
vocabulary of a large corpus fits in no single automaton, so its words are dealt out by the way they
take from the initial state. An edit leaves the first or the second half of a word as it was. Words
that share their first half start alike, and so do words that share their second half when they are
read backwards; each such group has its own small acceptor, in which only the other half is left to
compare.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.llm.tokens import by_size
from tripgraph.session import materialize

_LETTERS = "a-zÀ-ÿ"
_AT_ONCE = 1 << 18  # words or pairs held before they are handed on

_END = 0  # the state that no letter leads out of


class States:
    """States of minimal automata: for each, the next state by letter; the empty string marks the end of a word."""

    def __init__(self) -> None:
        self.next: list[dict[str, int]] = [{}]
        self._numbers: dict[tuple, int] = {(): _END}

    def number(self, ways: dict[str, int]) -> int:
        """The one state with these ways on."""
        key = tuple(ways.items())
        number = self._numbers.get(key)
        if number is None:
            number = self._numbers[key] = len(self.next)
            self.next.append(ways)
        return number

    def acceptor(self, words: Iterable[str]) -> int:
        """Initial state of the smallest automaton that accepts just the sorted ``words``."""
        path: list[dict[str, int]] = [{}]  # ways on from each state that the last word went through
        last = ""
        for word in words:
            shared = 0
            for one, other in zip(word, last):
                if one != other:
                    break
                shared += 1
            self._settle(path, last[shared:])
            path += [{} for _ in range(len(word) - shared)]
            path[-1][""] = _END
            last = word
        self._settle(path, last)
        return self.number(path[0])

    def _settle(self, path: list[dict[str, int]], letters: str) -> None:
        for letter in reversed(letters):
            number = self.number(path.pop())
            path[-1][letter] = number

    def both_accept(self, one: int, other: int, but: str = "") -> Iterator[str]:
        """Strings accepted from both states, without those that begin with ``but``."""
        ways = [(one, other, "")]
        while ways:
            one, other, read = ways.pop()
            beside = self.next[other]
            for letter, state in self.next[one].items():
                if letter in beside and (read or not but or letter != but):
                    if letter:
                        ways.append((state, beside[letter], read + letter))
                    else:
                        yield read

    def one_edit_apart(self, words: int, longer: int) -> Iterator[tuple[str, str]]:
        """Pairs that the composed automaton accepts.

        These are two of ``words``, all of one length, that differ in one letter, and one of ``words``
        with one of the ``longer``, which have one letter more, if this letter makes the difference.
        """
        ways = [(words, longer, "")]
        while ways:  # both have read the same so far: the edit comes here or later
            state, ahead, read = ways.pop()
            here, beside = self.next[state], self.next[ahead]
            if len(here) > 1:
                for (a, one), (b, other) in combinations(here.items(), 2):
                    for rest in self.both_accept(one, other):
                        yield read + a + rest, read + b + rest
            for letter, after in beside.items():
                # Beside an equal letter it doesn't matter which one is new: take the last.
                for rest in self.both_accept(state, after, but=letter):
                    yield read + rest, read + letter + rest
            for letter, after in here.items():
                if letter:
                    ways.append((after, beside.get(letter, _END), read + letter))


def frequent_words(docs: DataFrame, letters: int = 7, least: int = 2, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences, for words of at least ``letters`` letters and ``least`` occurrences.

    A word is a maximal run of Latin letters (up to U+00FF) in which A-Z are taken as a-z. A null
    text has none.
    """
    run = re.compile(f"[{_LETTERS}]{{{letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for whole in batches:
            for batch in by_size(whole, text):
                for value in batch.column(text).drop_null().to_pylist():
                    counts.update(run.findall(value.encode().lower().decode()))  # bytes: A-Z only
                if len(counts) >= _AT_ONCE:
                    yield _batch(word=counts.keys(), n=counts.values())
                    counts.clear()
        yield _batch(word=counts.keys(), n=counts.values())

    counts = docs.select(text).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return materialize(counts.filter(F.col("n") >= least), "words")


def _batch(**columns: Iterable) -> pa.RecordBatch:
    kinds = {"n": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(list(c), kinds.get(name, pa.string())) for name, c in columns.items()],
                                      names=list(columns))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different values of ``word`` that one inserted, deleted or replaced letter
    turns into each other, each pair once."""
    size = F.length("word")
    # In a pair the shorter word, or either if they are equally long, says where the halves meet.
    roles = words.select("word", F.explode(F.array(*(
        F.struct((size - more).alias("size"), F.lit(bool(more)).alias("longer")) for more in (0, 1)))).alias("role"))
    half = F.floor(F.col("role.size") / 2).cast("int")
    ways = roles.filter("role.size > 0").select("role.*", F.explode(F.array(
        F.struct(F.lit(False).alias("backwards"), F.col("word").alias("way"), half.alias("known")),
        F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("way"),
                 (F.col("role.size") - half).alias("known")))).alias("w"))
    group = ["size", "backwards", "start"]
    ways = ways.select("size", "w.backwards", F.expr("left(w.way, w.known)").alias("start"), "longer",
                       F.expr("substr(w.way, w.known + 1)").alias("rest"))

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in [*group, "longer", "rest"])))
        found: list[tuple[str, str]] = []
        for (_, backwards, start), members in groupby(rows, key=lambda row: row[:3]):
            states = States()
            sides = {longer: states.acceptor(row[4] for row in some) for longer, some in groupby(members, key=lambda row: row[3])}
            for one, other in states.one_edit_apart(sides.get(False, _END), sides.get(True, _END)):
                if not backwards:
                    found.append((start + one, start + other))
                elif other[1:] != one:  # a letter put in where the halves meet is found forwards
                    found.append(((start + one)[::-1], (start + other)[::-1]))
                if len(found) >= _AT_ONCE:
                    yield _batch(a=[a for a, _ in found], b=[b for _, b in found])
                    found.clear()
        yield _batch(a=[a for a, _ in found], b=[b for _, b in found])

    return ways.repartition(*group).sortWithinPartitions(*group, "longer", "rest").mapInArrow(compose, "a string, b string")


def group_spellings(words: DataFrame, times: int = 10) -> DataFrame:
    """The likely right spelling of each of ``words`` (a table of ``word``, each once, and its count ``n``).

    ``n_near`` is the number of words one edit away. ``form`` is the most frequent of them (of equals the
    first by code points) if it is at least ``times`` as frequent as the word, and ``form_n`` its count;
    else both are null. ``root`` is where the forms of forms end: the word itself if it has none.
    """
    words = words.select("word", "n")
    pairs = near_words(words)
    near = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                        .alias("p")).select(F.col("p.a").alias("near"), F.col("p.b").alias("word"))
    best = near.join(words, "word").groupBy("near").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "word")).alias("best"))
    form = F.when(-F.col("best.n") >= times * F.col("n"), F.col("best"))
    rows = materialize(words.join(best.withColumnRenamed("near", "word"), "word", "left").select(
        "word", form["word"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-form["n"]).alias("form_n")),
        "spellings")
    return rows.join(_roots(rows, times), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(rows: DataFrame, times: int) -> DataFrame:
    """``word`` and ``root`` of all words that have a ``form``."""
    most = rows.agg(F.max("form_n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(most, times)))  # counts grow by this factor at least with every step
    links = rows.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):  # each time, ways become twice as long
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return links
