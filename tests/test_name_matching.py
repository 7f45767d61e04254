"""Matching on blocking keys must find every match that a brute-force comparison of all terms and names finds."""

from __future__ import annotations

from collections import Counter
from random import Random

from flawlake.operators.name_matching import (
    generate_candidate_pairs,
    find_closest_names,
    find_substring_matches,
    get_known_names,
)
from tests.brute_force.advisories import edit_distance
from tests.rows import assert_rows_equal, create_df

LETTERS = "abé\U0001f600"


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    chars = list(text)
    for _ in range(num_edits):
        position = rng.randint(0, len(chars))
        chars[position : position + rng.randint(0, 1)] = rng.choice([*LETTERS, ""])
    return "".join(chars)


def test_suggestions_for_short_and_very_long_names(spark):
    rng = Random(4)
    lengths = [*range(8)] * 6 + [30, 127, 128, 129, 130, 160, 256, 257, 513]
    names = ["".join(rng.choices(LETTERS, k=length)) for length in lengths]
    terms = {
        apply_random_edits(name, num_edits, rng)
        for name in names
        for num_edits in (1, 2, 2, 3)
    } - {"", *names}
    expected = []
    for term in terms:
        candidates = [
            (name, count)
            for name, count in Counter(names).items()
            if abs(len(name) - len(term)) <= 3
        ]
        distance, _, name = min(
            (edit_distance(term, name), -count, name) for name, count in candidates
        )
        expected.append((term, name, distance) if distance <= 2 else (term, None, None))
    actual = find_closest_names(
        create_df(spark, "term string", zip(terms)),
        create_df(spark, "package_name string", zip(names)),
    )
    assert_rows_equal(actual, expected)


def test_every_pair_within_two_edits_is_a_candidate(spark):
    rng = Random(6)
    # Use a separate alphabet per pair so that no other string shares its prefix and adds a branch point.
    alphabets = [
        [chr(0x4E00 + 2 * i + offset) for offset in (0, 1)] for i in range(3000)
    ]
    pairs = [
        ["".join(rng.choices(alphabet, k=rng.randint(3, 6))) for _ in range(2)]
        for alphabet in alphabets
    ]
    pairs = {(term, name) for term, name in pairs if 0 < edit_distance(term, name) <= 2}
    df = create_df(spark, "term string, package_name string", pairs)
    assert pairs <= set(
        map(
            tuple,
            generate_candidate_pairs(df, get_known_names(df))
            .select("term", "package_name")
            .collect(),
        )
    )


def test_long_common_prefix_generates_few_candidates(spark):
    rng = Random(7)
    texts = [
        "org.example." * 20 + "".join(rng.choices("abcdefghijklmnop", k=8))
        for _ in range(4000)
    ]
    terms_df = create_df(spark, "term string", zip([*texts[:2000], texts[-1] + "x"]))
    names_df = get_known_names(
        create_df(spark, "package_name string", zip(texts[2000:]))
    )
    assert 1 <= generate_candidate_pairs(terms_df, names_df).count() < 2000


def test_substrings_of_any_length_match_at_any_position(spark):
    rng = Random(5)
    names = {"".join(rng.choices(LETTERS, k=length)) for length in range(70)}
    substrings = [
        name[rng.randint(0, len(name)) :][: rng.randint(0, 60)]
        for name in sorted(names) * 3
    ]
    terms = {
        *names,
        *substrings,
        *(apply_random_edits(substring, 1, rng) for substring in substrings),
    }
    actual = find_substring_matches(
        create_df(spark, "term string", zip(terms)),
        create_df(spark, "package_name string", zip(names)),
    )
    assert_rows_equal(
        actual, [(term, name) for term in terms for name in names if term in name]
    )
