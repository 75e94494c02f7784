import numpy as np
import pytest

from newsgrid.llm import repeats
from newsgrid.llm.repeats import remove_repeats, whole_characters
from newsgrid.llm.suffixes import permuted_common_prefixes, suffix_array


def brute_force(documents, length):
    """``documents`` is a list of texts in order; returns the set of removed byte positions of each."""
    seen, out = set(), []
    for data in documents:
        gone = set()
        for i in range(len(data) - length + 1):
            piece = data[i:i + length]
            if piece in seen:
                gone.update(range(i, i + length))
            seen.add(piece)
        out.append(gone)
    return out


def positions(spans):
    return {i for s in spans for i in range(s["start"], s["end"])}


def test_suffix_array_of_large_alphabets_and_runs():
    rng = np.random.default_rng(2)
    for n, largest in ((3000, 2500), (5000, 100_000), (4000, 3)):
        t = np.append(np.repeat(rng.integers(1, largest, n), rng.integers(1, 4, n)), 0)
        sa = suffix_array(t)
        # In a suffix array, equal first symbols leave the order to the suffixes one further on.
        rank = np.empty(len(t), np.int64)
        rank[sa] = np.arange(len(t))
        a, b = sa[1:-1], sa[2:]
        assert (np.sort(sa) == np.arange(len(t))).all() and sa[0] == len(t) - 1
        assert ((t[a] < t[b]) | (t[a] == t[b]) & (rank[a + 1] < rank[b + 1])).all()


def test_a_run_of_one_character_has_few_anchors(spark):
    data = b"x" + b"-" * 3_000_000 + b"y"
    assert len(repeats.anchors(data, 100)[0]) < 1000
    rows = [(1, "-" * 20_000), (2, "a" + "-" * 9_000 + "b" * 150), (3, "ab" * 3_000 + "-" * 99)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    wanted = brute_force([t.encode() for _, t in rows], 100)
    assert {r["doc_id"]: positions(r["removed"]) for r in found} == {i + 1: w for i, w in enumerate(wanted)}


def test_suffix_array_and_common_prefixes_match_plain_sorting():
    rng = np.random.default_rng(0)
    for n in range(1, 80):
        t = np.append(rng.integers(1, 2 + n % 5, n), 0).astype(np.int16)
        if n % 4 == 0:
            t = np.append(np.tile(t[:3] + 1, n), 0)
        sa = suffix_array(t)
        assert sa.tolist() == sorted(range(len(t)), key=lambda i: t[i:].tolist())
        common = permuted_common_prefixes(t, sa)
        for before, at in zip(sa, sa[1:]):
            a, b = t[before:], t[at:]
            shared = next(k for k in range(min(len(a), len(b))) if a[k] != b[k])
            assert common[at] == shared


@pytest.mark.parametrize("length", [40, 100])
def test_removes_what_occurred_earlier(odd_documents, length):
    # One of the two rows under id 9 is left out here, as their order follows from a hash.
    documents = odd_documents.where("doc_id is null or doc_id != 9 or text like 'other%'")
    source = sorted({(r["doc_id"], r["text"]) for r in documents.collect()}, key=lambda r: -1 if r[0] is None else r[0])
    found = {r["doc_id"]: r for r in remove_repeats(documents, length).collect()}
    for (key, text), gone in zip(source, brute_force([(t or "").encode() for _, t in source], length)):
        data = (text or "").encode()
        assert positions(found[key]["removed"]) == gone
        assert found[key]["kept"] == bytes(b for i, b in enumerate(data) if i not in gone)
        assert found[key]["n_bytes"] == len(data)
    assert remove_repeats(odd_documents, length).count() == odd_documents.count()


def test_random_texts(spark):
    rng = np.random.default_rng(3)
    parts = ["".join(rng.choice(list("abé "), 70)) for _ in range(12)]
    texts = ["".join(parts[i] for i in rng.integers(0, 12, rng.integers(0, 9))) for _ in range(60)]
    found = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5), 100)
    rows = {r["doc_id"]: positions(r["removed"]) for r in found.collect()}
    assert [rows[i] for i in range(60)] == brute_force([t.encode() for t in texts], 100)


def test_a_passage_of_many_documents_exceeds_no_shard(spark, monkeypatch):
    limit, search = 4000, repeats._earlier_strings

    def bounded(contexts, length):
        assert sum(map(len, contexts)) < 3 * limit
        return search(contexts, length)

    monkeypatch.setattr(repeats, "SHARD", limit)
    monkeypatch.setattr(repeats, "SAMPLE", 1, raising=False)
    monkeypatch.setattr(repeats, "_earlier_strings", bounded)
    rng = np.random.default_rng(5)
    # Made-up texts: the same passage between different ones, at times followed by one of three endings.
    passage, *endings = ("".join(rng.choice(list("abcdefgh "), 150)) for _ in range(4))
    texts = ["".join(rng.choice(list("abcdefgh "), 120)) + passage + (endings[i % 3] if i % 4 == 0 else "")
             + "".join(rng.choice(list("abcdefgh "), 120)) for i in range(300)]
    found = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5), 100)
    rows = {r["doc_id"]: positions(r["removed"]) for r in found.collect()}
    assert [rows[i] for i in range(300)] == brute_force([t.encode() for t in texts], 100)


def test_empty_table_and_cut_characters(spark, no_documents):
    assert remove_repeats(no_documents).count() == 0
    cut = spark.createDataFrame([("é".encode()[1:] + b"a",), (None,)], "kept binary").select(whole_characters("kept").alias("t"))
    assert [r["t"] for r in cut.collect()] == ["a", None]
