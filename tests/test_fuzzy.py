"""Similarity kernels against worked examples and brute-force definitions."""

from hypothesis import given, settings
from hypothesis import strategies as st

from linklens.functions import fuzzy

# (a, b, token set, partial, edit distance, confidence) worked by hand from the definitions.
EXAMPLES = [
    ("Maria Garcia", "Maria Garcia", 100, 100, 0, 100.0),
    ("Maria Garcia", "Maria Gacia", 96, 91, 1, 93.1333),
    ("Maria Garcia", "Garcia, Maria", 100, 75, 5, 82.3077),
    ("Maria Garcia", "M. Garcia", 86, 78, 4, 78.9333),
    ("Maria Garcia", "MARIA GARCIA", 100, 25, 9, 55.0),
    ("Ann", "Annabelle", 50, 100, 6, 66.6667),
    ("maria.garcia", "mgarcia7", 60, 80, 6, 66.0),
    ("12 Oak Street", "12 Oak St", 82, 100, 4, 86.6462),
    ("12 Oak Street", "98 Oak Street", 87, 85, 2, 85.7231),
    ("15551234567", "15551234568", 91, 91, 1, 90.9818),
    ("15551234567", "115551234567", 96, 100, 1, 96.7333),
    ("15551234567", "15559876543", 45, 45, 6, 45.0909),
    ("---", "---", 0, 100, 0, 60.0),
    ("", "", 0, 100, 0, 40.0),
    ("", "Ann", 0, 0, 3, 0.0),
]


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        prev, row[0] = row[:], i
        for j, cb in enumerate(b, 1):
            row[j] = min(prev[j] + 1, row[j - 1] + 1, prev[j - 1] + (ca != cb))
    return row[-1]


def lcs_table(a: str, b: str) -> int:
    t = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            t[i][j] = t[i - 1][j - 1] + 1 if a[i - 1] == b[j - 1] else max(t[i - 1][j], t[i][j - 1])
    return t[-1][-1]


def confidence(a: str, b: str) -> float:
    n = max(len(a), len(b))
    edit = (1 - levenshtein(a, b) / n) * 100 if n > 0 else 0
    return 0.4 * fuzzy.token_set_ratio(a, b) + 0.4 * fuzzy.partial_ratio(a, b) + 0.2 * edit


def test_worked_examples():
    for a, b, t, p, d, c in EXAMPLES:
        assert fuzzy.token_set_ratio(a, b) == t, (a, b)
        assert fuzzy.partial_ratio(a, b) == p, (a, b)
        assert levenshtein(a, b) == d
        assert abs(confidence(a, b) - c) < 1e-4, (a, b)


def test_batch_equals_scalar_on_examples():
    left = [e[0] for e in EXAMPLES] + [None, "x"]
    right = [e[1] for e in EXAMPLES] + ["x", None]
    t, p = fuzzy.score_pairs(left, right)
    assert t[-2:] == [None, None] and p[-2:] == [None, None]
    for (a, b, tt, pp, _, _), ti, pi in zip(EXAMPLES, t, p):
        assert (ti, pi) == (tt, pp)


def test_unicode_tokens():
    # Latin-1 letters are dropped before tokenising; other scripts are kept as words.
    assert fuzzy.token_set_ratio("José", "Jos") == 100
    assert fuzzy.token_set_ratio("Иван Петров", "петров иван") == 100
    assert fuzzy.partial_ratio("Иван", "Иван Петров") == 100


text = st.text(alphabet=st.sampled_from(list("abcAB .-é1_Ж")), max_size=14)


@settings(max_examples=300, deadline=None)
@given(text, text)
def test_lcs_matches_textbook(a, b):
    assert fuzzy.lcs_length(a, b) == lcs_table(a, b)


@settings(max_examples=300, deadline=None)
@given(text, text)
def test_scores_bounded_and_token_set_symmetric(a, b):
    t = fuzzy.token_set_ratio(a, b)
    p = fuzzy.partial_ratio(a, b)
    assert 0 <= t <= 100 and 0 <= p <= 100
    assert t == fuzzy.token_set_ratio(b, a)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(text, text), min_size=1, max_size=40))
def test_batched_alignment_equals_single_pair(pairs):
    left = [a for a, _ in pairs]
    right = [b for _, b in pairs]
    t, p = fuzzy.score_pairs(left, right)
    for (a, b), ti, pi in zip(pairs, t, p):
        assert ti == fuzzy.token_set_ratio(a, b)
        assert pi == fuzzy.partial_ratio(a, b)


def test_ratio_rounds_the_exact_percentage_half_to_even():
    # 23 common characters in 80: 57.5 percent
    assert fuzzy.base_ratio("a" * 23 + "b" * 17, "a" * 23 + "c" * 17) == 58


def textbook_starts(shorter: str, longer: str) -> set[int]:
    """Window starts from the whole table of edit distances."""
    d = [[levenshtein(shorter[:i], longer[:j]) for j in range(len(longer) + 1)] for i in range(len(shorter) + 1)]
    starts, i, j = set(), len(shorter), len(longer)
    while i and j:
        if shorter[i - 1] == longer[j - 1]:
            starts.add(max(j - i, 0))
            i, j = i - 1, j - 1
        elif d[i - 1][j - 1] + 1 == d[i][j]:
            i, j = i - 1, j - 1
        elif d[i][j - 1] + 1 == d[i][j]:
            j -= 1
        else:
            i -= 1
    return starts


@settings(max_examples=200, deadline=None)
@given(text, text)
def test_window_starts_match_the_table_of_edit_distances(a, b):
    shorter, longer = sorted((a, b), key=len)
    assert fuzzy._alignment_anchors(shorter, longer) == textbook_starts(shorter, longer)


def test_values_longer_than_a_lane_score_as_single_pairs():
    # made-up addresses of 60 to 70 characters
    values = ["12 Oak Street, Flat 7, " + "Upper Harbor Mill Sunset Maple Terrace, Springfield"[k:] + "x" * k for k in range(-4, 14)]
    pairs = [(a, b) for a in values for b in values]
    t, p = fuzzy.score_pairs(*map(list, zip(*pairs)))
    assert t == [fuzzy.token_set_ratio(*q) for q in pairs] and p == [fuzzy.partial_ratio(*q) for q in pairs]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(text, text), min_size=1, max_size=20))
def test_edit_distances_come_with_the_ratios(pairs):
    # made-up values; those with a tail no longer fit in a lane
    pairs += [(a + "x" * 70, b + "y" * 66) for a, b in pairs[:3]]
    left, right = map(list, zip(*pairs))
    *ratios, distances = fuzzy.compare_pairs([*left, None], [*right, "x"])
    assert distances == [*(levenshtein(a, b) for a, b in pairs), None]
    assert [r[:-1] for r in ratios] == [*fuzzy.score_pairs(left, right)]
