"""Base scores for CVSS 3.1 and 4.0 vectors, following the FIRST specifications."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flawlake.functions.basics import let, look_up

# Minimum score for each qualitative severity rating.
RATINGS = {"NONE": 0.0, "LOW": 0.1, "MEDIUM": 4.0, "HIGH": 7.0, "CRITICAL": 9.0}

# CVSS 3.1: the weight of each metric value. Privileges Required has higher weights when Scope is Changed.
_V3_IMPACT = {"H": 0.56, "L": 0.22, "N": 0.0}
_V3_WEIGHTS = {
    "AV": {"N": 0.85, "A": 0.62, "L": 0.55, "P": 0.2},
    "AC": {"L": 0.77, "H": 0.44},
    "PR": {"N": 0.85, "L": 0.62, "H": 0.27},
    "UI": {"N": 0.85, "R": 0.62},
    "S": {"U": 1.0, "C": 1.08},
    "C": _V3_IMPACT,
    "I": _V3_IMPACT,
    "A": _V3_IMPACT,
}
_V3_PRIVILEGES_SCOPE_CHANGED = {"N": 0.85, "L": 0.68, "H": 0.5}

# CVSS 4.0: the values of each base metric, from the most to the least severe.
_V4_VALUES = {
    "AV": "NALP",
    "AC": "LH",
    "AT": "NP",
    "PR": "NLH",
    "UI": "NPA",
    "VC": "HLN",
    "VI": "HLN",
    "VA": "HLN",
    "SC": "HLN",
    "SI": "HLN",
    "SA": "HLN",
}

# CVSS 4.0: scores of the macro vectors reachable from base metrics, keyed by (EQ1, EQ2, EQ3), with values
# for EQ4 = 1 and EQ4 = 2. Base metrics alone give EQ5 = 0, and EQ6 = 0 unless EQ3 = 2.
_V4_MACRO_SCORES = {
    (0, 0, 0): (10.0, 9.3),
    (0, 0, 1): (9.3, 8.8),
    (0, 0, 2): (7.9, 6.9),
    (0, 1, 0): (9.5, 9.2),
    (0, 1, 1): (9.2, 8.4),
    (0, 1, 2): (7.1, 6.3),
    (1, 0, 0): (9.4, 8.7),
    (1, 0, 1): (8.6, 7.2),
    (1, 0, 2): (6.5, 5.3),
    (1, 1, 0): (9.0, 7.7),
    (1, 1, 1): (7.4, 6.1),
    (1, 1, 2): (5.8, 2.3),
    (2, 0, 0): (8.6, 7.0),
    (2, 0, 1): (7.2, 5.3),
    (2, 0, 2): (4.7, 2.4),
    (2, 1, 0): (7.3, 5.4),
    (2, 1, 1): (6.1, 4.6),
    (2, 1, 2): (2.4, 1.0),
}
# Macro vector scores for EQ6 = 1. EQ3 and EQ6 are scored jointly, so these are lower neighbours of the above.
_V4_LOW_REQUIREMENT_SCORES = {
    (0, 0, 0): (9.6, 9.0),
    (0, 0, 1): (9.2, 8.0),
    (0, 1, 0): (9.1, 8.1),
    (0, 1, 1): (8.2, 7.0),
    (1, 0, 0): (8.9, 7.5),
    (1, 0, 1): (7.6, 5.7),
    (1, 1, 0): (7.7, 6.6),
    (1, 1, 1): (5.9, 5.2),
    (2, 0, 0): (7.4, 5.4),
    (2, 0, 1): (5.7, 3.6),
    (2, 1, 0): (5.5, 4.3),
    (2, 1, 1): (5.1, 1.8),
}
# EQ1 to EQ4 as (metrics, {level: (offset, depth)}). The offset is the severity distance from maximum
# severity to the level's most severe vector; the depth is the number of severity steps the level spans.
_V4_EQUIVALENCE_CLASSES = (
    (("AV", "PR", "UI"), {0: (0, 1), 1: (1, 4), 2: (3, 5)}),
    (("AC", "AT"), {0: (0, 1), 1: (1, 2)}),
    (("VC", "VI", "VA"), {0: (0, 7), 1: (1, 8), 2: (3, 10)}),
    (("SC", "SI", "SA"), {1: (0, 5), 2: (3, 4)}),
)


def rating(score: Column) -> Column:
    """Return the qualitative severity rating for a score, or null if the score is null."""
    ratings_desc = list(RATINGS.items())[::-1]
    return let(
        score,
        lambda value: F.coalesce(
            *[F.when(value >= min_score, name) for name, min_score in ratings_desc]
        ),
    )


def _parse_metric_indices(
    vector: Column, prefix: str, allowed_values: Mapping[str, Sequence[str]]
) -> Column:
    """Parse a vector into a struct of zero-based indices into each metric's allowed values.

    Return null unless the vector starts with the prefix and has every metric exactly once, with an allowed value.
    """

    def parse_index(metric: str) -> Column:
        metric_value = F.array_join(
            F.regexp_extract_all(vector, F.lit(f"/{metric}:([^/]*)")), "/"
        )
        return look_up(
            {value: index for index, value in enumerate(allowed_values[metric])},
            metric_value,
        ).alias(metric)

    def null_if_invalid(indices: Column) -> Column:
        return F.when(
            vector.rlike(rf"\A{prefix}/")
            & sum(indices[metric] for metric in allowed_values).isNotNull(),
            indices,
        )

    return let(F.struct(*map(parse_index, allowed_values)), null_if_invalid)


def cvss3_base_score(vector: Column) -> Column:
    """Return the CVSS 3.1 base score of a 3.0 or 3.1 vector, or null if the vector is invalid."""

    def compute_score(indices: Column) -> Column:
        def get_weight(
            metric: str, weights: Mapping[str, float] | None = None
        ) -> Column:
            return F.lit(list((weights or _V3_WEIGHTS[metric]).values()))[
                indices[metric]
            ]

        scope_changed = indices["S"] == 1
        privileges_weight = F.when(
            scope_changed, get_weight("PR", _V3_PRIVILEGES_SCOPE_CHANGED)
        ).otherwise(get_weight("PR"))
        exploitability = (
            8.22
            * get_weight("AV")
            * get_weight("AC")
            * privileges_weight
            * get_weight("UI")
        )
        impact_subscore = 1 - (1 - get_weight("C")) * (1 - get_weight("I")) * (
            1 - get_weight("A")
        )
        impact = F.when(
            scope_changed,
            7.52 * (impact_subscore - 0.029) - 3.25 * F.pow(impact_subscore - 0.02, 15),
        ).otherwise(6.42 * impact_subscore)
        raw_score = F.least(get_weight("S") * (impact + exploitability), F.lit(10.0))
        # Rounding to five decimals first keeps floating-point error from raising a score by 0.1.
        return F.when(impact <= 0, 0.0).when(
            impact > 0, F.ceil(F.round(raw_score * 100_000) / 10_000) / 10
        )

    return let(
        _parse_metric_indices(
            vector, r"CVSS:3\.[01]", {name: list(w) for name, w in _V3_WEIGHTS.items()}
        ),
        compute_score,
    )


def _v4_interpolation(levels: tuple[int, ...]) -> list[float]:
    """Return a macro vector's linear coefficients: the intercept, then each equivalence class's penalty per step.

    For each class, the score drops by a fraction of the gap to the next lower macro vector, in proportion
    to the severity distance from the most severe vector in the current one. The penalties are averaged over
    the classes that have a lower neighbour; EQ5 always has one but contributes no penalty.
    """

    def get_macro_score(eq1: int, eq2: int, eq3: int, eq4: int) -> float:
        return _V4_MACRO_SCORES[eq1, eq2, eq3][eq4 - 1]

    lower_scores = {
        index: get_macro_score(
            *(level + (position == index) for position, level in enumerate(levels))
        )
        for index, (_, by_level) in enumerate(_V4_EQUIVALENCE_CLASSES)
        if levels[index] + 1 in by_level
    }
    if levels[2] < 2:
        lower_scores[2] = max(
            lower_scores[2], _V4_LOW_REQUIREMENT_SCORES[levels[:3]][levels[3] - 1]
        )
    macro_score = get_macro_score(*levels)
    offsets, depths = zip(
        *(
            by_level[level]
            for (_, by_level), level in zip(_V4_EQUIVALENCE_CLASSES, levels)
        )
    )
    penalties = [
        (macro_score - lower_scores.get(index, macro_score))
        / depth
        / (len(lower_scores) + 1)
        for index, depth in enumerate(depths)
    ]
    return [
        macro_score
        + sum(penalty * offset for penalty, offset in zip(penalties, offsets)),
        *penalties,
    ]


def cvss4_base_score(vector: Column) -> Column:
    """Return the CVSS-B score (base metrics only) of a 4.0 vector, or null if the vector is invalid."""
    coeffs_by_macro_vector = {
        "".join(map(str, levels)): _v4_interpolation(levels)
        for levels in itertools.product(
            *(by_level for _, by_level in _V4_EQUIVALENCE_CLASSES)
        )
    }

    def compute_score(indices: Column) -> Column:
        distances = [
            sum(indices[metric] for metric in metrics)
            for metrics, _ in _V4_EQUIVALENCE_CLASSES
        ]
        any_max_severity = [
            F.least(*[indices[metric] for metric in metrics]) == 0
            for metrics, _ in _V4_EQUIVALENCE_CLASSES
        ]
        macro_vector = F.concat(
            F.when(distances[0] == 0, "0")
            .when(any_max_severity[0] & (indices["AV"] < 3), "1")
            .otherwise("2"),
            F.when(distances[1] == 0, "0").otherwise("1"),
            F.when(indices["VC"] + indices["VI"] == 0, "0")
            .when(any_max_severity[2], "1")
            .otherwise("2"),
            F.when(any_max_severity[3], "1").otherwise("2"),
        )
        raw_score = let(
            look_up(coeffs_by_macro_vector, macro_vector),
            lambda coeffs: coeffs[0]
            - sum(
                coeffs[index] * distance
                for index, distance in enumerate(distances, start=1)
            ),
        )
        no_impact = distances[2] + distances[3] == 12
        return F.when(no_impact, 0.0).otherwise(F.round(F.round(raw_score, 6), 1))

    return let(_parse_metric_indices(vector, r"CVSS:4\.0", _V4_VALUES), compute_score)
