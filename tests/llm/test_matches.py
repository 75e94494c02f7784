"""Operators that match texts against each other or against templates, compared with plain Python."""

import re
from collections import Counter

import numpy as np

from newsgrid.llm import fm_index, host_rules, jaccard, licenses

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def order(row):
    return tuple((x is not None, x) for x in row)


def brute_force_classes(rows):
    """``(doc_id, class_id, n_links, n_copies)`` by comparing all pairs."""
    sets = []
    for _, text in rows:
        found = words(text)
        k = min(5, len(found))
        sets.append(frozenset(tuple(found[i:i + k]) for i in range(len(found) - k + 1)) if k else None)
    different = set(sets) - {None}
    near = {s: [t for t in different if t != s and len(s & t) >= 0.8 * len(s | t)] for s in different}
    out = []
    for (key, _), own in zip(rows, sets):
        if own is None:
            out.append((key, key, 0, 1))
            continue
        group, front = {own}, [own]
        while front:
            front = [t for s in front for t in near[s] if t not in group]
            group.update(front)
        ids = [k for (k, _), s in zip(rows, sets) if s in group]
        out.append((key, min(ids, key=lambda k: (k is not None, k)), len(near[own]), sets.count(own)))
    return sorted(out, key=order)


def test_near_copies_match_all_pairs(odd_documents):
    rows = [tuple(r) for r in odd_documents.select("doc_id", "text").collect()]
    found = jaccard.similar_documents(odd_documents).select("doc_id", "class_id", "n_links", "n_copies").collect()
    assert sorted(map(tuple, found), key=order) == brute_force_classes(rows)


def test_blocks_of_a_large_bucket_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 4)
    base = [f"word{i}" for i in range(200)]
    rows = [(i, " ".join([*base[:7 * i], f"new{i}", *base[7 * i + 1:]])) for i in range(1, 25)]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.select("doc_id", "class_id", "n_links", "n_copies").collect()), key=order) == brute_force_classes(rows)


def test_prefixes_are_shortened_where_few_texts_join():
    # Sizes by symbols left out: the first tree is crowded, the second is not.
    short = jaccard.shorten_prefixes([[2, 900, 900, 900]] + [[2, 2, 2, 3]] * 11, 0.8, 0.998)
    assert short[0] == 0 and max(short[1:]) == 2
    assert jaccard.shorten_prefixes([[2, 2, 2, 2]] * 16, 0.8, 0.9) == [0] * 16

    def found(short):
        return 1 - np.prod([1 - 0.8 ** (jaccard.DEPTH - s) for s in short + [jaccard.SYMBOLS] * (jaccard.TREES - len(short))])

    assert found(short) >= 0.998 > found([0] * 16) > 0.97


def test_recall_of_barely_similar_texts(spark):
    # Made-up pairs: of 200 words, each pair's second text has another word at two to four places, so that 0.8 is just met or missed.
    rng = np.random.default_rng(8)
    rows = []
    for i in range(600):
        own = [f"w{x}" for x in rng.integers(0, 50_000, 200)]
        rows.append((2 * i, " ".join(own)))
        for at in rng.permutation(40)[:4] * 5:
            own[at] = "new"
        rows.append((2 * i + 1, " ".join(own)))
    found = {r["doc_id"]: r["class_id"] for r in jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    linked = []
    for (key, a), (other, b) in zip(rows[::2], rows[1::2]):
        a, b = ({tuple(t.split()[i:i + 5]) for i in range(196)} for t in (a, b))
        if len(a & b) >= 0.8 * len(a | b):
            linked.append(found[other] == key)
        else:
            assert found[other] == other
    assert len(linked) > 500 and np.mean(linked) >= 0.98


def test_one_document_of_each_class_stays(odd_documents, no_documents):
    kept = jaccard.keep_one(odd_documents)
    ids = sorted((r["doc_id"] for r in kept.collect()), key=lambda k: -1 if k is None else k)
    # 5 and 7 are near copies of 2; "One!" has the words of "one".
    assert ids == [None, 2, 3, 9, 9, 11, 12, 13, 14, 15, 16, 17, 18]
    assert kept.columns == odd_documents.columns
    clashing = odd_documents.selectExpr("*", "doc_id as _row_key", "'a' as row", "source as class_id")
    assert jaccard.keep_one(clashing).where("_row_key <=> doc_id and row = 'a' and class_id <=> source").count() == len(ids)
    assert jaccard.keep_one(no_documents).count() == 0


def test_benchmark_passages_match_a_plain_search(spark, odd_documents, no_documents):
    texts = {r["doc_id"]: r["text"] for r in odd_documents.where("doc_id in (2, 3, 16)").collect()}
    items = [("a", " ".join(texts[3].split()[70:100]).upper()), ("b", "One"), ("c", None), ("d", "!!"), ("e", texts[2]),
             ("f", " ".join(texts[16].split()[29_900:29_915])), ("f2", "never seen here"), ("g", "12 34"), ("a", "one"),
             (None, texts[3]), ("long", texts[16])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    expected = []
    for key, text in odd_documents.select("doc_id", "text").collect():
        own, hit, ids = words(text), set(), set()
        for item, passage in items:
            looked = words(passage)
            k = min(13, len(looked))
            windows = {tuple(looked[i:i + k]) for i in range(len(looked) - k + 1)} if k else ()
            for i in range(len(own) - k + 1 if windows else 0):
                if tuple(own[i:i + k]) in windows:
                    hit.update(range(i, i + k))
                    ids.update({item} - {None})
        expected.append((key, len(own), sorted(hit), sorted(ids)))
    for block_bytes in (fm_index.BLOCK_BYTES, 100):
        found = [(r["doc_id"], r["n_words"], sorted({i for s in r["spans"] for i in range(s["start"], s["end"])}), sorted(r["item_ids"]))
                 for r in fm_index.find_passages(odd_documents, benchmark, block_bytes=block_bytes).collect()]
        assert sorted(found, key=order) == sorted(expected, key=order)
    assert fm_index.find_passages(no_documents, benchmark).count() == 0
    assert fm_index.find_passages(odd_documents, benchmark.where("item_id = 'none'")).where("size(spans) > 0").count() == 0


def test_quality_measures_of_whole_texts(spark, odd_documents, no_documents):
    lines = "a b c d e é\n \na b c d e é\n#x $ a|b\na b c d e é"
    documents = odd_documents.select("doc_id", "text", "source").union(spark.createDataFrame([(30, lines, "a")], "a long, b string, c string"))
    expected = []
    for key, text, _ in documents.collect():
        found = re.findall("[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        often = Counter(runs)
        repeated = {j for i, r in enumerate(runs) if often[r] > 1 for j in range(i, i + 5)}
        full = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        expected.append((key, len(found), sum(map(len, found)), len(re.findall("[#*$%&|<>]", text or "")),
                         len(full) - len(set(full)), len(repeated), len(found) < 10 or 100 * len(repeated) > 20 * len(found)))
    judged = host_rules.judge(documents)
    assert sorted(map(tuple, judged.select("doc_id", *host_rules.MEASURES, "base_failed").collect()), key=order) == sorted(expected, key=order)
    assert judged.where("base_failed and kept").count() == 0
    assert host_rules.judge(no_documents).count() == 0


def test_license_phrases_at_every_place(spark, odd_documents, no_documents):
    rows = [(1, "CC-BY and cc by, cc, by"), (1, "GNU General Public License. All rights reserved"), (None, "general public licence"), (3, None)]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string"))
    exact = sorted((r["n_words"], sorted((s["label"], s["first_word"]) for s in r["spans"] if s["exact"])) for r in found.collect())
    assert exact == [(0, []), (3, []), (7, [("cc-by", 0), ("cc-by", 3), ("cc-by", 5)]), (7, [("gpl", 1), ("reserved", 4)])]
    assert licenses.scan(odd_documents).count() == odd_documents.count()
    assert licenses.scan(no_documents).count() == 0


def test_license_notices_get_no_other_label(spark):
    # Notices as commonly written, with made-up words around them.
    notices = {
        "licensed under a Creative Commons Attribution 4.0 International License": [],
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": [],
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": [],
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": ["cc-by-sa"],
        "licensed under a Creative Commons Attribution-Share Alike 4.0 International License": ["cc-by-sa"],
        "licensed under the GNU General Public License, version 2": [],
        "licensed under the GNU Lesser General Public License, version 3": [],
        "licensed under the GNU General Public License, version 3": ["gpl-3.0"],
        "licensed under the GNU General Public License v3.0": ["gpl-3.0"],
        "under the terms of the GNU General Public License as published by the Free Software Foundation": [],
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": ["lgpl"],
        "under the terms of the GNU Library General Public License as published by the Free Software Foundation": ["lgpl"],
        "Licensed under the Mozilla Public License, Version 2.0": [],
        "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
        "Licensed under the well-known Apache License, Version 2.0": ["apache-2.0"],
        "Licensed under the Apache License, Version 1.1": [],
        "Licensed under CC BY-NC-ND 4.0": [],
        "Licensed under CC BY-NC 4.0": ["cc-by-nc"],
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software": [],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": ["mit"],
    }
    rows = [(notice, f"This text is {notice} and 7 more words follow.") for notice in notices]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r["doc_id"]: [s["label"] for s in r["spans"] if not s["exact"]] for r in found} == notices


def test_whole_license_texts_are_found_with_changes(spark):
    from newsgrid.llm.license_texts import TEXTS

    # Made-up files: license texts with a few other words, and a text that only shares its beginning.
    rows = []
    for t in TEXTS:
        own = t.text.split()
        own[12:13] = ["some", "other", "words"]
        rows.append((t.label, "Copyright 2020 Somebody " * 3 + " ".join(own) + " The end of it."))
    rows.append(("none", " ".join(TEXTS[1].text.split()[:25]) + " and then something else " * 20))
    found = licenses.scan(spark.createDataFrame(rows, "doc_id string, text string"), templates=TEXTS).collect()
    spans = [(r["doc_id"], [(s["label"], s["first_word"]) for s in r["spans"]]) for r in found]
    assert sorted(spans) == sorted([(t.label, [(t.label, 9)]) for t in TEXTS] + [("none", [])])

