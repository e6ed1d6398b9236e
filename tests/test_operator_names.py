"""Tests comparing fuzzy grouping of operator names with brute-force pairwise matching."""

import random
import re
from collections import Counter
from functools import cache

from pyarrow import parquet

from crashlake.matching.operator_names import canonical_spellings, operator_name_groups
from tests.support import brute_force_components, df_from_columns, collect_tuples


@cache
def plain(operator):
    return re.sub(" +", " ", operator.lower().strip(" "))


def within_one_edit(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def linked(first, second):
    first, second = plain(first), plain(second)
    return first == second or (
        min(len(first), len(second)) >= 8 and within_one_edit(first, second)
    )


def brute_force_groups(operators):
    counts = Counter(operator for operator in operators if operator and plain(operator))
    return sorted(
        (
            operator,
            counts[operator],
            min(group, key=lambda name: (-counts[name], name)),
            sum(map(counts.get, group)),
        )
        for operator, group in brute_force_components(list(counts), linked).items()
    )


def test_matches_brute_force_on_sample_and_edge_case_reports(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        operators = parquet.read_table(f"{data_dir}/crash_reports.parquet")[
            "operator"
        ].to_pylist()
        assert sorted(
            collect_tuples(operator_name_groups(spark, data_dir))
        ) == brute_force_groups(operators)


def test_matches_brute_force_on_near_duplicate_and_long_names(spark):
    # Generate names from a small alphabet so that many differ by one edit or an adjacent transposition.
    rng = random.Random(0)
    operators = [
        "".join(rng.choices("ab\N{AIRPLANE DEPARTURE}", k=rng.randint(7, 9)))
        for _ in range(700)
    ]
    operators += ["x" * length for length in (62, 63, 64, 65, 67)] + [
        "y" * 500 + suffix for suffix in ("", "z", "qqq")
    ]
    assert sorted(
        collect_tuples(canonical_spellings(df_from_columns(spark, operator=operators)))
    ) == brute_force_groups(operators)
