"""Find stretches in which a text repeats itself, word for word, over and over.

The longest Lyndon word that starts at a place is the root of a loop there, if
any loop is to be found, under the words' order or its reverse.  The first phase
of Baier's suffix sorter groups places by just these Lyndon words, so its groups
give their lengths for one order; a second pass does so for the reverse.  Each
root is then extended to both sides as long as words one period apart agree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A loop has at least this many words and this many rounds.
LEAST_WORDS, LEAST_ROUNDS = 6, 4

#: Words in the windows that must recur near a place for it to lie in a loop.
RECURRING = 3


def lyndon_lengths(codes: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    Groups of places hold suffixes with a common start, at first one word.
    From the highest group down, each member's start is appended to that of the
    nearest place before it in a lower group.  Such places move to new groups
    just above their old ones, higher the more members follow them.
    """
    n, by_code = len(codes), defaultdict(list)
    for place, code in enumerate(codes):
        by_code[code].append(place)
    groups = [by_code[code] for code in sorted(by_code)]
    sizes, below, above = [1] * len(groups), list(range(-1, len(groups) - 1)), [*range(1, len(groups)), -1]
    group_of, lengths = [0] * n, [0] * n
    for number, members in enumerate(groups):
        for place in members:
            group_of[place] = number
    # Neighbours among the places not yet done; the last element stands for both ends.
    before, after = [*range(-1, n - 1), n - 1], [*range(1, n + 1), 0]
    group = len(groups) - 1
    while group >= 0:
        size, followers = sizes[group], {}
        for place in groups[group]:
            if group_of[place] == group:
                lengths[place] = size
                left, right = before[place], after[place]
                after[left], before[right] = right, left
                if 0 <= left < n:
                    followers[left] = followers.get(left, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for place, times in followers.items():
            moved.setdefault((times, group_of[place]), []).append(place)
        for times, old in sorted(moved, reverse=True):
            new, next_up = len(groups), above[old]
            groups.append(moved[times, old])
            sizes.append(sizes[old] + times * size)
            below.append(old)
            above.append(next_up)
            above[old] = below[next_up] = new  # the group on top is never an old one, so next_up exists
            for place in groups[new]:
                group_of[place] = new
        group = below[group]
    return lengths


def _stretches(codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches outside which no loop can lie: each window of a loop recurs
    within one period, which is at most a quarter of the loop."""
    waiting = [(0, len(codes))]
    while waiting:
        start, end = waiting.pop()
        if end - start < LEAST_WORDS:
            continue
        part = codes[start:end]
        base = int(part.max()) + 1
        windows = part[:-2] * base + part[1:-1]
        if base**RECURRING >= 2**63:
            windows = np.unique(windows, return_inverse=True)[1]
        windows = windows * base + part[2:]
        order = np.argsort(windows, kind="stable")
        near = np.diff(order) <= (end - start) // LEAST_ROUNDS
        near &= windows[order[1:]] == windows[order[:-1]]
        recurs = np.zeros(end - start + 2, bool)  # by window, from place 1 on
        recurs[order[1:][near] + 1] = recurs[order[:-1][near] + 1] = True
        edges = np.flatnonzero(recurs[1:] != recurs[:-1])
        for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
            found = (start + first, start + last + RECURRING - 1)
            if found == (start, end):
                yield found
            else:
                waiting.append(found)


def find_loops(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All loops of a text as (start, length, period), by start, then period.

    A loop is a stretch whose words agree one period apart, that no further
    word extends, of ``LEAST_WORDS`` words and ``LEAST_ROUNDS`` periods or more.
    The period is its smallest one.
    """
    numbers = defaultdict(count().__next__)
    codes, loops = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), set()
    for first, last in _stretches(codes):
        part = codes[first:last]
        places = np.arange(len(part))
        for ordered in (part, len(numbers) - part):
            period = np.array(lyndon_lengths(ordered.tolist()))
            # From some root of a loop on, all but its first round is still to come.
            root = places + 2 * period <= len(part)
            root[root] = part[places[root]] == part[places[root] + period[root]]
            root[root] = part[places[root] + period[root] - 1] == part[places[root] + 2 * period[root] - 1]
            for p in np.unique(period[root]).tolist():
                differ = np.concatenate([[-1], np.flatnonzero(part[:-p] != part[p:]), [len(part) - p]])
                at = np.unique(np.searchsorted(differ, places[root & (period == p)]))
                starts, lengths = differ[at - 1] + 1, differ[at] + p - differ[at - 1] - 1
                long = lengths >= max(LEAST_WORDS, LEAST_ROUNDS * p)
                loops.update((first + s, n, p) for s, n in zip(starts[long].tolist(), lengths[long].tolist()))
    return sorted(loops, key=lambda loop: (loop[0], loop[2]))


def collapse(words: list[bytes], loops: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without all but the first round of each loop."""
    if not loops:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in loops:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [w for w, dropped in zip(words, np.cumsum(edges).tolist()) if not dropped]


def collapse_loops(documents: DataFrame) -> DataFrame:
    """Each document's loops, and its text with one round of each.

    ``documents`` has doc_id and text.  Returns doc_id, n_words, loops (start,
    length and period in words, by start, then period) and collapsed_text
    (words joined by one blank), a row for each input row.  A null or empty
    text has no words and no loops.  Rows are judged one by one, so repeated
    rows and null ids give rows of their own; other columns are ignored, and an
    empty table gives an empty result.
    """

    @F.pandas_udf("n_words long, loops array<struct<start:long,length:long,period:long>>, collapsed_text string")
    def collapsed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode().split()
            loops = find_loops(words)
            rows.append((len(words), [dict(zip(("start", "length", "period"), x)) for x in loops], b" ".join(collapse(words, loops)).decode()))
        return pd.DataFrame(rows, columns=["n_words", "loops", "collapsed_text"])

    return documents.select("doc_id", collapsed.asNondeterministic()("text").alias("result")).select("doc_id", "result.*")
