"""Removal of repeated passages against every window compared in plain Python."""

from __future__ import annotations

import random
import re

import pytest

from invkit.llm import substring_dedup


def brute(docs: list[tuple], span: int) -> list[tuple]:
    first, out = {}, []
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    for i, words in texts:
        for k in range(len(words) - span + 1):
            window = tuple(words[k:k + span])
            if i is not None:
                first[window] = min(i, first.get(window, i))
    for i, words in texts:
        gone = {k + j for k in range(len(words) - span + 1) if i is not None and first[tuple(words[k:k + span])] < i for j in range(span)}
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(map(str, out))


def of(pick: random.Random, n: int, signs: str = "abcdefgh") -> list[str]:
    return ["".join(pick.choice(signs) for _ in range(pick.randrange(1, 7))) for _ in range(n)]


@pytest.mark.parametrize("seed, span", [(1, 13), (2, 13), (3, 5)])
def test_equals_every_window_compared(spark, seed, span):
    pick = random.Random(seed)
    passages = [of(pick, n) for n in (12, 13, 14, 30, 60, 200)]
    docs = [(i, " ".join(sum([pick.choice(passages)[pick.randrange(5):] + of(pick, pick.randrange(3)) for _ in range(4)], []))) for i in range(60)]
    docs += [(100 + i, " ".join(of(pick, 300, "ab"))) for i in range(5)] + [(200 + i, "x " * (10 + i)) for i in range(20)]
    docs += [(50, docs[3][1]), (7, "a new text\n" + docs[3][1]), (7, docs[9][1]), (None, docs[0][1]), (None, None), (300, None), (301, ""), (302, " \n"),
             (303, "é中😀 x \v" * 40), (304, "é中😀 x \n" * 40), (305, docs[0][1]), (305, docs[0][1])]
    pick.shuffle(docs)
    given = spark.createDataFrame([(t, i, 1) for i, t in docs], "text string, doc_id long, mark int").repartition(4)
    found = substring_dedup.remove_repeated(given, span)
    assert sorted(str(tuple(r)) for r in found.collect()) == brute(docs, span)


def test_ids_of_text_and_an_empty_table(spark):
    text = " ".join(of(random.Random(5), 20))
    given = spark.createDataFrame([("b", text), ("a", text), ("B", "z " + text)], "doc_id string, text string")
    assert {r.doc_id: r.n_removed for r in substring_dedup.remove_repeated(given).collect()} == {"B": 0, "a": 20, "b": 20}
    assert substring_dedup.remove_repeated(given.limit(0)).collect() == []


def test_automaton_knows_every_passage():
    pick = random.Random(9)
    for _ in range(300):
        automaton, before = substring_dedup.Automaton(), []
        for own in range(6):
            words = [pick.randrange(3) for _ in range(pick.randrange(1, 14))]
            span = pick.randrange(1, 5)
            want = [i for i in range(span - 1, len(words)) if any(
                words[i - span + 1:i + 1] == b[k:k + span] for b in before for k in range(len(b)))]
            ends, known = automaton.repeated(words, own, span)
            assert ends == want
            assert known is any(words == b[k:k + len(words)] for b in before for k in range(len(b)))
            if not known:
                automaton.add(words, own)
            before.append(words)
