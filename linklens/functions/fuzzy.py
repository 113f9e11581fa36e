"""String similarity kernels used by the field match rules.

Two scores need more than Spark's built-in string functions:

* the token-set ratio, which compares the sorted word sets of two values, and
* the partial ratio, which scores the shorter value against the best-aligned
  window of the longer one.

The edit distance falls out of the alignment that the partial ratio needs, so it is returned with them.

Both ratios rest on the base ratio ``R(a, b) = round_half_even(100 * 2M / (len a + len b))``
where ``M`` is the length of the longest common subsequence.  The functions here
work on whole Arrow batches: Spark partitions and shuffles the pairs, and each
Python worker scores one batch at a time.  Within a batch every distinct value
pair is scored once, and the edit-distance alignments of the partial ratio are
computed for many pairs at once with numpy.
"""

from __future__ import annotations

import re

import numpy as np

# Code points 128-255 are deleted before tokenising (Latin-1 supplement).
_DROP_LATIN1 = {cp: None for cp in range(128, 256)}
# Anything that is not a Unicode letter, digit or underscore separates tokens.
_NON_WORD = re.compile(r"(?ui)\W")
# The same for ASCII values, with lower-casing.
_ASCII_WORDS = "".join(c.lower() if c.isalnum() or c == "_" else " " for c in map(chr, range(128)))


def _code_points(strings: list[str], lens: np.ndarray, width: int) -> np.ndarray:
    """Code points of ``strings`` as rows of a ``width``-wide matrix, zeros behind them, in the smallest type that holds them."""
    flat = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    top = int(flat.max(initial=0))
    out = np.zeros((len(strings), width), dtype=np.uint8 if top < 1 << 8 else np.uint16 if top < 1 << 16 else np.uint32)
    out[np.arange(width) < lens[:, None]] = flat
    return out


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, bit-parallel over ``a``."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for pos, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << pos)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - v.bit_count()


def base_percent(a: str, b: str) -> float:
    """Base similarity in percent, unrounded; equal strings give 100."""
    if a == b:
        return 100.0
    if not a or not b:
        return 0.0
    return 200 * lcs_length(a, b) / (len(a) + len(b))


def base_ratio(a: str, b: str) -> int:
    """Base ratio 0-100, rounded half to even."""
    return int(round(base_percent(a, b)))


def _token_process(value: str) -> str:
    if value.isascii():
        return value.translate(_ASCII_WORDS).strip()
    return _NON_WORD.sub(" ", value.translate(_DROP_LATIN1)).lower().strip()


def token_set_ratio(a: str, b: str) -> int:
    """Similarity that ignores case, punctuation, word order and repeated words."""
    p1 = _token_process(a)
    p2 = _token_process(b)
    if not p1 or not p2:
        return 0
    t1 = set(p1.split())
    t2 = set(p2.split())
    common = " ".join(sorted(t1 & t2))
    only1 = " ".join(sorted(t1 - t2))
    only2 = " ".join(sorted(t2 - t1))
    x = (common + " " + only1).strip()
    y = (common + " " + only2).strip()
    return max(base_ratio(common, x), base_ratio(common, y), base_ratio(x, y))


def _alignment(shorter: str, longer: str) -> tuple[set[int], int]:
    """Window starts implied by one minimum-cost edit alignment (single pair), and its cost, the edit distance.

    The alignment is traced back from the end, preferring a match, then a
    substitution, then skipping a character of the longer string, then one of
    the shorter string.  Every matched ``shorter[i] == longer[j]`` contributes
    ``max(j - i, 0)``.

    Edit distances are kept as differences between neighbouring cells, a column of them in a few numbers' bits.  Two suffice
    for the way back: whether a cell equals the one diagonally before it, and whether it exceeds the one for a character
    less of the longer string.
    """
    places: dict[str, int] = {}
    for i, ch in enumerate(shorter):
        places[ch] = places.get(ch, 0) | 1 << i
    full = (1 << len(shorter)) - 1
    up, down = full, 0
    columns = []
    for ch in longer:
        mask = places.get(ch, 0)
        same = ((((mask & up) + up) ^ up) | mask | down) & full
        more = down | full & ~(same | up)
        columns.append((same, more))
        more, less = more << 1 | 1, (same & up) << 1
        up, down = (less | ~(same | more)) & full, more & same
    anchors = set()
    i, j = len(shorter), len(longer)
    while i > 0 and j > 0:
        same, more = columns[j - 1]
        if shorter[i - 1] == longer[j - 1]:
            anchors.add(max(j - i, 0))
            i, j = i - 1, j - 1
        elif not same >> i - 1 & 1:
            i, j = i - 1, j - 1
        elif more >> i - 1 & 1:
            j -= 1
        else:
            i -= 1
    # the last column's differences lead from its top cell, which holds the number of columns, to its bottom one
    return anchors, len(longer) + up.bit_count() - down.bit_count()


def _alignment_anchors(shorter: str, longer: str) -> set[int]:
    return _alignment(shorter, longer)[0]


def partial_ratio_from_anchors(a: str, b: str, anchors: set[int] | None) -> int:
    if a == b:
        return 100
    if not a or not b:
        return 0
    if len(a) <= len(b):
        shorter, longer = a, b
    else:
        shorter, longer = b, a
    if anchors is None:
        anchors = _alignment_anchors(shorter, longer)
    n = len(shorter)
    best = 0.0
    for o in anchors | {len(longer) - n}:
        r = base_percent(shorter, longer[o : o + n])
        if r > best:
            best = r
    return int(round(best))


def partial_ratio(a: str, b: str) -> int:
    """Best-window similarity of the shorter value inside the longer one."""
    return partial_ratio_from_anchors(a, b, None)


# Characters of the shorter value that fit in one lane.
LANE = 64
# Character comparisons made at once; more would not stay in the processor's cache.
COMPARISONS = 4_000_000


def _lanes(pairs: list[tuple[str, str]], chosen: list[int]):
    """Chunks of pairs of similar length, each with ``(indices, shorter lengths, longer lengths, full, masks)``.

    ``masks[k, j]`` has the bits of the places at which the shorter value of pair ``k`` has the ``j``-th character of the longer
    one, and ``full`` the bits of all its places.
    """
    chosen = sorted(chosen, key=lambda k: len(pairs[k][1]))
    while chosen:
        size = max(1, COMPARISONS // (LANE * len(pairs[chosen[-1]][1])))
        chunk, chosen = chosen[-size:], chosen[:-size]
        n = np.array([len(pairs[k][0]) for k in chunk])
        m = np.array([len(pairs[k][1]) for k in chunk])
        short = _code_points([pairs[k][0] for k in chunk], n, -(-int(n.max()) // 8) * 8)
        long_ = _code_points([pairs[k][1] for k in chunk], m, int(m.max()))
        full = np.uint64(0xFFFFFFFFFFFFFFFF) >> (LANE - n).astype(np.uint64)
        masks = np.zeros((*long_.shape, LANE // 8), dtype=np.uint8)
        masks[:, :, : short.shape[1] // 8] = np.packbits(long_[:, :, None] == short[:, None, :], axis=2, bitorder="little")
        masks = masks.view("<u8")[:, :, 0] & full[:, None]
        masks[np.arange(masks.shape[1]) >= m[:, None]] = 0
        yield np.array(chunk), n, m, full, masks


def lcs_lengths(pairs: list[tuple[str, str]]) -> np.ndarray:
    """LCS lengths of many pairs of non-empty strings, the shorter one first.

    Pairs whose shorter side fits in a lane run the bit-parallel recurrence in numpy, one step per character of the longer
    side; the rest use Python integers.
    """
    out = np.zeros(len(pairs), dtype=np.int64)
    for chunk, n, _, full, masks in _lanes(pairs, [k for k, (a, _) in enumerate(pairs) if len(a) <= LANE]):
        v = full.copy()
        for j in range(masks.shape[1]):
            u = v & masks[:, j]
            v = ((v + u) | (v - u)) & full
        out[chunk] = n - np.bitwise_count(v)
    for k, (a, b) in enumerate(pairs):
        if len(a) > LANE:
            out[k] = lcs_length(a, b)
    return out


def _window_starts(n: np.ndarray, m: np.ndarray, full: np.ndarray, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """:func:`_alignment` for many pairs: which windows are to be scored, and the edit distances.

    ``[k, o]`` of the first is true when the window from ``o`` is one of the alignment's or the last one.
    """
    kept, longer = np.empty_like(masks), np.empty_like(masks)
    up, down = full.copy(), np.zeros_like(full)
    distance = np.zeros(len(n), dtype=np.int64)
    one = np.uint64(1)
    for j in range(masks.shape[1]):
        mask = masks[:, j]
        same = (((mask & up) + up) ^ up) | mask | down
        more = down | ~(same | up)
        kept[:, j], longer[:, j] = same, more
        more, less = (more << one) | one, (same & up) << one
        up, down = less | ~(same | more), more & same
        ends = np.flatnonzero(m == j + 1)
        if len(ends):
            distance[ends] = j + 1 + np.bitwise_count(up[ends] & full[ends]).astype(int) - np.bitwise_count(down[ends] & full[ends])
    found = np.zeros((len(n), masks.shape[1] + 1), dtype=bool)
    found[np.arange(len(n)), m - n] = True
    rows, i, j = np.arange(len(n)), n.copy(), m.copy()
    while len(rows):
        bit = (i - 1).astype(np.uint64)
        match = (masks[rows, j - 1] >> bit & one).astype(bool)
        found[rows[match], np.maximum(j - i, 0)[match]] = True
        step = match | ~(kept[rows, j - 1] >> bit & one).astype(bool)
        over = ~step & (longer[rows, j - 1] >> bit & one).astype(bool)
        i, j = i - ~over, j - (step | over)
        on = (i > 0) & (j > 0)
        rows, i, j = rows[on], i[on], j[on]
    return found, distance


def partial_ratios(pairs: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Partial ratios and edit distances of many pairs of different, non-empty strings, the shorter one first."""
    out, distances = np.zeros(len(pairs), dtype=np.int64), np.zeros(len(pairs), dtype=np.int64)
    for chunk, n, m, full, masks in _lanes(pairs, [k for k, (a, _) in enumerate(pairs) if len(a) <= LANE]):
        windows, distances[chunk] = _window_starts(n, m, full, masks)
        pair, start = np.nonzero(windows)
        size = n[pair]
        masks = np.pad(masks, ((0, 0), (0, int(n.max()))))
        places, flat = pair * masks.shape[1] + start, masks.ravel()
        v = full[pair]
        for t in range(int(n.max())):
            u = v & np.where(t < size, flat[places + t], np.uint64(0))
            v = (v + u) | (v - u)
        common = size - np.bitwise_count(v & full[pair])
        percent = 200 * common / (size + np.minimum(size, m[pair] - start))
        best = np.zeros(len(chunk))
        np.maximum.at(best, pair, percent)
        out[chunk] = np.rint(best)
    for k, (a, b) in enumerate(pairs):
        if len(a) > LANE:
            anchors, distances[k] = _alignment(a, b)
            out[k] = partial_ratio_from_anchors(a, b, anchors)
    return out, distances


def token_set_ratios(pairs: list[tuple[str, str]]) -> list[int]:
    """Token-set ratios of many pairs.

    The words in common come first in both compared strings, so only what follows them needs a common subsequence.
    """
    tokens = {value: frozenset(_token_process(value).split()) for value in {v for pair in pairs for v in pair}}
    out = [0] * len(pairs)
    asked, rests = [], []
    for k, (a, b) in enumerate(pairs):
        t1, t2 = tokens[a], tokens[b]
        if not t1 or not t2:
            continue
        if t1 <= t2 or t2 <= t1:
            out[k] = 100
            continue
        both = t1 & t2
        head = 0
        if both:
            head = len(" ".join(both)) + 1
            t1, t2 = t1 - both, t2 - both
        x, y = " ".join(sorted(t1) if len(t1) > 1 else t1), " ".join(sorted(t2) if len(t2) > 1 else t2)
        asked.append((k, head, len(x), len(y)))
        rests.append((x, y) if len(x) <= len(y) else (y, x))
    if asked:
        k, head, x, y = np.array(asked).T
        whole = 200 * (head + lcs_lengths(rests)) / (2 * head + x + y)
        common = np.maximum(head - 1, 0)
        best = np.maximum(whole, 200 * common / (common + head + np.minimum(x, y)))
        for place, ratio in zip(k.tolist(), np.rint(best).astype(int).tolist()):
            out[place] = ratio
    return out


def compare_pairs(left: list, right: list) -> tuple[list, list, list]:
    """Token-set ratios, partial ratios and edit distances for aligned lists of values.

    ``None`` on either side gives ``None``.  Each distinct pair is compared once, all of a batch together in numpy.
    """
    places: dict[tuple[str, str], int] = {}
    slots = [-1 if a is None or b is None else places.setdefault((a, b), len(places)) for a, b in zip(left, right)]
    pairs = list(places)
    token_set = token_set_ratios(pairs)
    partial, distance = [100 if a == b else 0 for a, b in pairs], [len(a) + len(b) if a != b else 0 for a, b in pairs]
    aligned = [k for k, (a, b) in enumerate(pairs) if a != b and a and b]
    ratios, edits = partial_ratios([pairs[k] if len(pairs[k][0]) <= len(pairs[k][1]) else pairs[k][::-1] for k in aligned])
    for k, ratio, edit in zip(aligned, ratios.tolist(), edits.tolist()):
        partial[k], distance[k] = ratio, edit
    for scores in (token_set, partial, distance):
        scores.append(None)  # where a missing value's -1 leads
    return [token_set[k] for k in slots], [partial[k] for k in slots], [distance[k] for k in slots]


def score_pairs(left: list, right: list) -> tuple[list, list]:
    """Token-set and partial ratios for aligned lists of values; ``None`` on either side gives ``None`` scores."""
    return compare_pairs(left, right)[:2]
