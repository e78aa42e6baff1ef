"""The corpus operators against plain statements of their rules, on small made-up tables."""

from __future__ import annotations

import os
import random
import re
import struct
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from invkit.llm import (bpe, components, decontamination, license_scan, packing, pii, quality_classifier, quality_rules,
                        simhash_dedup, token_counts, url_filter, warc_archive)
from invkit.llm.jobs import tokenizer_definition
from invkit.sources.tables import read_table

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "Ünï çödé 中文 😀"), (5, "Ünï çödé 中文 😀"), (None, "no id"), (6, "a " * 30_000)]


def docs_of(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randrange(2, 7))) for _ in range(n))


def test_texts_are_hashed_a_megabyte_at_a_time():
    texts = pa.array(["a" * n for n in (700_000, 300_000, 100_000, 3_000_000, 0, 5)])
    whole = pa.record_batch([pa.array(range(6)), texts], ["doc_id", "text"]).slice(1)
    parts = list(decontamination._parts(whole))
    assert [p.column(0).to_pylist() for p in parts] == [[1, 2], [3], [4, 5]]


def test_decontamination_equals_brute_force(spark):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items = [(1, prose(1, 40)), (2, prose(2, 10)), (3, prose(3, 9)), (4, prose(4, 5)), (5, "Zebra"), (6, ""), (7, None), (8, prose(1, 15)),
             (None, prose(9, 12))]
    body = prose(1, 40).split()
    docs = ODD + [(10, prose(1, 40)), (11, f"x {' '.join(body[5:15])}, y"), (12, " ".join(body[5:14])), (13, "q " + prose(3, 9).upper()),
                  (14, prose(4, 5) + " zebra " + prose(4, 5)), (15, prose(2, 10) * 3), (16, "the zebras"), (17, prose(9, 12)), (18, prose(50, 400))]
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    want = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if (k := tuple(w[i:i + size])) in windows:
                    hit |= {*range(i, i + size)}
                    found |= windows[k]
        want.append((doc, len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    got = decontamination.benchmark_overlaps(docs_of(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    got = got.select("doc_id", "n_words", decontamination.covered_words(got["spans"]), "items").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_words_cut_at_piece_borders(monkeypatch):
    import pyarrow as pa
    texts = pa.array([prose(i, 30) for i in range(20)] + ["", "x" * 50, "ab", "ab"])
    whole, bounds = decontamination.word_hashes(texts)
    monkeypatch.setattr(decontamination, "PIECE", 7)
    small, same = decontamination.word_hashes(texts)
    assert (whole == small).all() and (bounds == same).all() and whole[-1] == whole[-2]


def test_near_duplicates_equal_all_pairs(spark):
    base = prose(7, 300).split()
    near = [(100 + i, " ".join(base[:i] + ["changed"] + base[i + 1:])) for i in range(60)]
    docs = ODD + near + [(200 + i, prose(200 + i, 40)) for i in range(40)]
    rows = simhash_dedup.near_duplicates(docs_of(spark, docs)).collect()
    assert len(rows) == len(docs)
    prints = np.array([r.fingerprint for r in rows]).view(np.uint64)
    group = [*range(len(rows))]
    for i in range(len(rows)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 3):
            group = [group[i] if g == group[j] else g for g in group]
    for r, g in zip(rows, group):
        ids = [x.doc_id for x, h in zip(rows, group) if h == g and x.doc_id is not None]
        assert r.component_id == min(ids, default=None)


def test_large_cells_are_compared_in_blocks(spark):
    near = [(i, (1 << 40) ^ (1 << (i % 13)) ^ (1 << (i % 7 + 13))) for i in range(90)]
    nodes = spark.createDataFrame(list({p: (n, p) for n, p in near}.values()), "node long, fingerprint long")
    n = nodes.count()
    for block in (5, 1000):
        found = components.smallest_reachable(simhash_dedup.near_links(nodes, 3, block)).groupBy("component").count().collect()
        assert [r["count"] for r in found] == [n - 1]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, x) for x in range(20, 60)] + [(7, 7)]
    found = dict(components.smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(101, 161)}, **{x: 7 for x in range(20, 60)}}


def test_tokens_equal_the_library():
    definition = tokenizer_definition()
    library, count, ids = Tokenizer.from_str(definition), bpe.token_counter(definition), bpe.token_ids(definition)
    signs = [chr(i) for i in range(256)] + [*"ΣσςİıéΑ中文́​😀"] + ["<|endoftext|>", "'s", "'LL", "<|"]
    pick = random.Random(3)
    for _ in range(3000):
        text = "".join(pick.choice(signs) for _ in range(pick.randrange(12)))
        want = library.encode(text, add_special_tokens=False).ids
        assert sum(map(count, bpe.chunks(text))) == len(want)
        assert b"".join(map(ids, bpe.chunks(text))) == struct.pack(f"<{len(want)}I", *want)


def test_token_counts_of_odd_rows(spark):
    library = Tokenizer.from_str(tokenizer_definition())
    got = token_counts.count_tokens(docs_of(spark, ODD), tokenizer_definition()).collect()
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in ODD]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


@pytest.mark.parametrize("most_open", [1, 4, 100])
def test_packer_places_every_id_once(most_open):
    pick, packer, docs = random.Random(most_open), packing.Packer(64, most_open=most_open), {}
    for doc in range(300):
        docs[doc] = [pick.randrange(1 << 32) for _ in range(pick.choice([1, 5, 33, 40, 64, 200]))]
        packer.add(doc, struct.pack(f"<{len(docs[doc])}I", *docs[doc]))
    packer.finish()
    back, sequences = {d: {} for d in docs}, {}
    for doc, start, length, crc, total, sequence, offset, ids in packer.rows:
        values = struct.unpack(f"<{length}I", ids)
        assert crc == zlib.crc32(ids) and total == len(docs[doc])
        back[doc] |= {start + i: v for i, v in enumerate(values)}
        sequences.setdefault(sequence, []).append((offset, length))
    assert all([back[d][i] for i in range(len(back[d]))] == docs[d] for d in docs)
    assert sum(n for s in sequences.values() for _, n in s) == sum(map(len, docs.values()))
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] & (ends[-1] - 1) == 0 and ends[-1] <= 64


def test_packing_of_odd_rows(spark):
    rows = packing.pack(docs_of(spark, ODD), tokenizer_definition()).collect()
    assert sum(r.length for r in rows if r.doc_id == 1) == 1 and all(len(r.ids) == r.length for r in rows)
    assert packing.pack(docs_of(spark, []), tokenizer_definition()).count() == 0


def test_personal_data(spark):
    # All data below is made up for the test.
    texts = {
        1: ("Mail a.b@c.example.com, or x@y.z@w.v now", ["email:5:22", "email:27:32"]),
        2: ("host 10.0.0.255 and 10.0.0.256", ["ip:5:15"]),
        3: ("card 4111 1111 1111 1111 not 4111 1111 1111 1112", ["card:5:24"]),
        4: ("é +1 (243) 555-5526", ["phone:2:19"]),
        5: ("GB82 WEST 1234 5698 7654 32 / GB83 WEST 1234 5698 7654 32", ["iban:0:27"]),
        6: ("ssn 078-05-1120, part 078-05-1120", ["national_id:4:15", "national_id:22:33"]),
        7: (f"token = {'ab' * 20}", ["secret:8:48"]), 8: (f"digest {'ab' * 20}", []), 9: (None, []), 10: ("", []),
        11: ("1" * 100_000 + "a" * 100_000, []),
        12: (f"api_key={'ab' * 20}", ["secret:8:48"]), 13: (f"{'ab' * 20} is the SECRET_KEY", ["secret:0:40"]),
        14: (f"monkey {'x' * 35} {'ab' * 20} {'y' * 36} keys", []),
        15: (f"token for a.long.name@mail.example.com {'ab' * 20}", ["email:10:38", "secret:39:79"]),
        16: ("é😀" * 3000 + " 078-05-1120 (ssn)" + " x" * 3000 + " a@b.c", ["email:12019:12024", "national_id:6001:6012"]),
        17: ("AT61 1904 3002 3457 3201 BIC or BE68 5390 0754 7034 EUR, NO93 8601 1117 947", ["iban:0:24", "iban:32:51", "iban:57:75"]),
    }
    docs = docs_of(spark, [(i, t) for i, (t, _) in texts.items()])
    for row in pii.find_personal_data(docs).collect():
        assert [f"{s.kind}:{s.start}:{s.end}" for s in row.pii] == texts[row.doc_id][1], row.doc_id
    clean = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert clean[1] == "Mail <EMAIL>, or <EMAIL>@w.v now" and clean[2] == "host <IP> and 10.0.0.256"
    assert clean[9] is None and clean[10] == "" and clean[11] == texts[11][0]
    assert clean[6] == "ssn <NATIONAL_ID>, part <NATIONAL_ID>" and clean[12] == "api_key=<SECRET>" and clean[15] == "token for <EMAIL> <SECRET>"
    assert clean[17] == "<IBAN> BIC or <IBAN> EUR, <IBAN>"
    assert clean[16] == "é😀" * 3000 + " <NATIONAL_ID> (ssn)" + " x" * 3000 + " <EMAIL>"


def test_quality_statistics_and_votes(spark):
    docs = ODD + [(20, "x y z\nx y z\n\nx y z #"), (21, "the cat and the dog of the house is in a garden " + prose(3, 60))]
    rows = {r.doc_id: r for r in quality_rules.judge(docs_of(spark, docs)).collect()}
    assert tuple(rows[20])[1:6] == (10, 10, 1, 1, 9) and not rows[1].kept and rows[6].base_failed
    assert quality_rules.judge(docs_of(spark, [])).count() == 0


# Invented prose in languages whose function words the rules don't know.
RUSSIAN = ("Вчера вечером мы долго гуляли по старому городу и говорили о том, как изменилась наша жизнь за последние годы. Сестра вспомнила дом у реки, "
           "где летом собиралась вся семья, а отец рассказывал детям истории о далёких странах. Потом пошёл дождь, и нам пришлось спрятаться под крышей "
           "маленького кафе. Там было тепло, пахло свежим хлебом, хозяйка принесла чай с мёдом и спросила, откуда мы приехали.")
POLISH = ("Wczoraj wieczorem długo spacerowaliśmy po starym mieście i rozmawialiśmy o tym, jak zmieniło się nasze życie. Siostra przypomniała sobie dom nad "
          "rzeką, gdzie latem spotykała się cała rodzina, a ojciec opowiadał dzieciom historie o dalekich krajach. Potem zaczął padać deszcz, więc "
          "schowaliśmy się pod dachem małej kawiarni. Było tam ciepło, pachniało świeżym chlebem, właścicielka przyniosła herbatę z miodem.")
CHINESE = ("昨天晚上我们在老城里走了很久,谈起这些年生活的变化。姐姐想起河边的房子,夏天全家人都在那里团聚,父亲给孩子们讲远方国家的故事。"
           "后来下起了雨,我们只好躲进一家小咖啡馆。里面很暖和,有新鲜面包的香味,老板娘端来蜂蜜茶,问我们从哪里来。"
           "我们坐到很晚才离开,街上已经没有人了,只有路灯照着潮湿的石板。第二天早晨,天空放晴,我们决定坐船去对岸看看。")


def test_prose_in_other_languages_is_kept(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    more = docs.unionByName(docs_of(spark, [(-1, RUSSIAN), (-2, POLISH), (-3, CHINESE)]))
    judged = {r.doc_id: r for r in quality_rules.judge(more).filter("doc_id < 0").collect()}
    assert judged[-1].kept and judged[-2].kept and judged[-3].quality > 0.5
    scored = {r.doc_id: r.predicted for r in quality_classifier.classify(more, labels).filter("doc_id < 0").collect()}
    assert scored == {-1: 1, -2: 1, -3: 1}


def test_statistics_equal_plain_python(spark):
    pick = random.Random(5)
    texts = [None, "", " \n", "#a |b|\n\n#a |b|\n x\n x ", "a b", "a b c", "a a a a", prose(1, 200)]
    texts += ["".join(pick.choice("ab# \n\té😀") for _ in range(n)) for n in range(0, 400, 7)]
    texts += [" ".join(pick.choice("abcdef") for _ in range(n)) for n in (50, 200, 3000)]
    for row in quality_rules.text_statistics(docs_of(spark, list(enumerate(texts)))).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(row[c] for c in quality_rules.STATISTICS) == want, text


def test_cut_comes_from_all_labels(spark):
    # The sample holds a few dozen of 600 documents, of which every third is bad.
    docs = [(i, prose(i, 60) if i % 3 else "$$ | " * (20 + i % 7) + prose(i, 30)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in docs], "doc_id long, quality int")
    model = quality_classifier.fit(docs_of(spark, docs), labels, max_rows=40)
    rows = model.score(docs_of(spark, docs)).collect()
    assert all((r.score >= quality_classifier.GOOD_FROM) == (r.doc_id % 3 > 0) for r in rows)


def test_votes_are_weighed_by_agreement():
    found = quality_rules.estimate([((1, 1, -1), 40), ((1, 1, 1), 40), ((-1, -1, 1), 10), ((-1, -1, -1), 10)])
    assert found.rules[0] > 0.9 > 0.7 > found.rules[2]


def test_classifier_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_table(spark, folder, "labels")
    scored = quality_classifier.classify(read_table(spark, folder, "documents"), labels).join(labels, "doc_id").filter("held_out")
    right = scored.selectExpr("avg(int(predicted = quality))", "min(score)", "max(score)").first()
    assert right[0] > 0.95 and 0 <= right[1] <= right[2] <= 1


def test_classifier_without_labels(spark):
    docs = docs_of(spark, ODD).selectExpr("*", "1 as score")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.predicted for r in quality_classifier.classify(docs, none).collect()} == {1}


def test_url_rules(spark):
    rules = [url_filter.Rule("net/", "block"), url_filter.Rule("a.net/en/", "allow"), url_filter.Rule("*bad*stuff", "block", site=False)]
    cases = {"http://A.net/en/1": ("a.net/en/", "allow"), "http://x.a.net/e?/en/": ("net/", "block"), "http://net": (None, "allow"),
             "http://ba.net.org/": (None, "allow"), "http://q.org/BAD/x/stuff#y": (None, "block"), None: (None, "allow"), "": (None, "allow"),
             "no url": (None, "allow"), "http://xnet/": (None, "allow")}
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate([*cases, *cases])], "page_id long, url string, host string")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(cases) and all((r.rule, r.verdict) == cases[r.url] for r in rows)


def test_archive_round_trip(spark, tmp_path):
    long = "é" * 600
    pages = [(1, "http://a/", long), (2, "http://b/", long), (3, "http://c/", "short"), (4, None, "short"), (5, "http://d/", None)]
    root = str(tmp_path / "archive")
    warc_archive.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), root)
    rows = {r.page_id: r for r in warc_archive.read_archive(spark, root).collect()}
    assert {i: r.payload.decode() for i, r in rows.items()} == {i: h or "" for i, _, h in pages}
    assert (rows[1].record_type, rows[1].refers_to, rows[2].record_type) == ("revisit", 2, "response")
    assert spark.read.parquet(f"{root}/payloads").count() == 3
    warc_archive.export_warc(spark, root, str(tmp_path / "warc"), "none")
    data = b"".join(p.read_bytes() for p in sorted((tmp_path / "warc").glob("part-*")))
    records = 0
    while data:  # as a reader walks through: headers, then as many bytes as they say
        header, _, data = data.partition(b"\r\n\r\n")
        length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
        assert header.startswith(b"WARC/1.1\r\n") and data[length:length + 4] == b"\r\n\r\n"
        data, records = data[length + 4:], records + 1
    assert records == len(pages)


@pytest.mark.parametrize("found, put", [("Content-Length: ", "Content-Length: 1"), ("WARC-Type: revisit", "WARC-Type: response"),
                                        ("WARC-Refers-To: <urn:uuid:", "WARC-Refers-To: <urn:uuid:0"), ("sha1:", "sha1:0"), ("WARC-Type", "Type")])
def test_damaged_headers_are_noticed(spark, tmp_path, found, put):
    warc_archive.archive_pages(spark.createDataFrame([(1, "u", "x" * 1000), (2, "u", "x" * 1000)], "page_id long, url string, html string"), str(tmp_path / "a"))
    records = spark.read.parquet(str(tmp_path / "a/records"))
    records.withColumn("warc_header", F.replace("warc_header", F.lit(found), F.lit(put))).write.parquet(str(tmp_path / "b/records"))
    spark.read.parquet(str(tmp_path / "a/payloads")).write.parquet(str(tmp_path / "b/payloads"))
    assert warc_archive.read_archive(spark, str(tmp_path / "a")).select("record_type").count() == 2
    with pytest.raises(Exception, match="does not fit its record"):
        warc_archive.read_archive(spark, str(tmp_path / "b")).select("record_type").collect()


def test_each_notice_names_its_own_licence(spark):
    notices = license_scan.TEMPLATES + [
        ("MIT", "SPDX-License-Identifier: MIT"), ("GPL-2.0-only", "// SPDX-License-Identifier: (GPL-2.0-only"),
        ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
        ("Apache-2.0", "It is licensed under the Apache License 2.0, as all else here.")]
    docs = [(i + 100, f"{prose(i, i * 5)} {t} {prose(i + 50, 30)}") for i, (_, t) in enumerate(notices)]
    docs += [(99, f"{notices[0][1]} {prose(1, 20)} {notices[3][1]}"), (98, f"{notices[10][1]} {prose(2, 20)} {notices[14][1]}")]
    found = {(r.doc_id, r.license) for r in license_scan.find_licenses(docs_of(spark, ODD[:4] + docs)).collect()}
    assert found == {(i + 100, name) for i, (name, _) in enumerate(notices)} | {(99, "MIT"), (99, "Apache-2.0"), (98, "GPL-3.0"), (98, "AGPL-3.0")}


def test_rows_without_an_id_link_others(spark, monkeypatch):
    prints = {"a": 0, "b": 0b11, "c": 0b11111, "d": 0b111 << 40}
    monkeypatch.setattr(simhash_dedup, "with_fingerprints", lambda docs, *_: docs.replace(
        {k: str(v) for k, v in prints.items()}, subset="text").selectExpr("doc_id", "cast(text as bigint) as fingerprint"))
    for kind, ids in (("long", (5, None, 7, None)), ("string", ("e5", None, "e7", None))):
        docs = spark.createDataFrame(list(zip(ids, prints)), f"doc_id {kind}, text string")
        got = {r.fingerprint: r.component_id for r in simhash_dedup.near_duplicates(docs).collect()}
        # "b" has no id and is 2 bits from "a" and 3 from "c"; "d" is 3 bits from "a".
        assert got == dict.fromkeys(prints.values(), ids[0])


def test_fingerprints_in_plain_python():
    for text in ["", "one", "One two", "a b c", "a b c d " * 40, prose(3, 500), "é 中文 x \v y"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash_dedup.fingerprint(text) % (1 << 64) == want


def test_columns_of_any_name_pass_through(spark):
    names = ["_address", "_best", "_n", "_w", "_pii_text", "_text", "aside_1", "body", "found_email", "a.b", "score"]
    rows = spark.createDataFrame([(1, "http://a.net/", "mail a@b.c", *names)], "id int, url string, text string, " + ", ".join(f"`{n}` string" for n in names))
    rows = rows.withColumn("doc_id", rows["id"])
    none = spark.createDataFrame([], "doc_id long, quality int")
    for found in (url_filter.judge_urls(rows, [url_filter.Rule("net/", "block")]), pii.find_personal_data(rows), pii.redact(rows),
                  quality_classifier.classify(rows, none)):
        row = found.first().asDict()
        assert all(row[n] == n for n in names if n != "score" or "predicted" not in row)


def test_time_for_personal_data_grows_with_the_text(spark):
    # Made-up addresses, far more of them than any real document has.
    def text(n):
        return " ".join(f"u{i}@mail.example.com 10.{i % 256}.{i // 256 % 256}.7 host" for i in range(n))

    took = {}
    for n in (1000, 25_000, 50_000):
        docs, start = docs_of(spark, [(1, text(n))]), time.monotonic()
        clean = pii.redact(docs).first().text
        took[n] = time.monotonic() - start
        assert clean == " ".join(["<EMAIL> <IP> host"] * n)
    assert took[50_000] < 3.5 * took[25_000] + 2
    found = pii.find_personal_data(docs_of(spark, [(1, text(3000))])).first().pii
    want = [(k, m.start(), m.end()) for k, p in (("email", r"u\d+@mail\.example\.com"), ("ip", r"10\.\d+\.\d+\.7")) for m in re.finditer(p, text(3000))]
    assert [(s.kind, s.start, s.end) for s in found] == want


def test_long_chunks_are_not_remembered():
    counted = bpe.Remembered(len)
    assert counted["x" * 65] == 65 and not counted and counted["x" * 64] == 64 and len(counted) == 1
