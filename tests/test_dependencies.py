"""Rules between columns against counting them in plain Python."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from invkit.operators import dependencies


def brute(rows, columns):
    found = {}
    for size in (1, 2):
        for left in combinations(range(len(columns)), size):
            for c in set(range(len(columns))) - {*left}:
                groups = defaultdict(Counter)
                for row in rows:
                    groups[tuple(row[a] for a in left)][row[c]] += 1
                shared = [g for g in groups.values() if g.total() > 1]
                total, broken = sum(g.total() for g in shared), sum(g.total() - max(g.values()) for g in shared)
                if total and 20 * broken <= total and not any(((a,), c) in found for a in left if size == 2):
                    found[left, c] = (total, broken)
    return found


def test_rules_and_the_rows_that_break_them(spark):
    pick, rows = random.Random(4), []
    for _ in range(400):
        a, b = pick.randrange(6), pick.randrange(5)
        wrong = pick.random() < 0.03
        rows.append((str(a), str(b), f"{a}{b}", "x" if wrong else str(a * 7 % 5), str(a ^ b), "", str(pick.randrange(10**6))))
    rows += rows[:80]
    columns = [*"abcdefg"]
    merged = dependencies.merged_rows(spark.createDataFrame(rows, columns), columns).cache()
    found = dependencies.column_dependencies(merged, columns)
    want = brute(rows, columns)
    assert {(r.determinant, r.dependent): counts for r, counts in found.items()} == want
    broken = Counter()
    for r in dependencies.breaking_rows(merged, columns, list(found)).collect():
        broken[tuple(columns.index(c) for c in r.determinant), columns.index(r.dependent)] += r.n
    assert broken == Counter({k: n for k, (_, n) in want.items() if n})


def test_an_empty_table_has_no_rules(spark):
    merged = dependencies.merged_rows(spark.createDataFrame([], "a string, b string, c string"), [*"abc"])
    assert dependencies.column_dependencies(merged, [*"abc"]) == {}


def test_rules_that_a_third_of_the_rows_break_are_not_counted_in_full(spark):
    rows = [(str(i % 50), str(i % 3), str(i % 50 // 7)) for i in range(3000)]
    merged = dependencies.merged_rows(spark.createDataFrame(rows, [*"abc"]), [*"abc"]).cache()
    rules = [dependencies.Rule((a,), c) for a in range(3) for c in range(3) if a != c]
    assert dependencies._possible(merged, rules) == [dependencies.Rule((0,), 2)]
