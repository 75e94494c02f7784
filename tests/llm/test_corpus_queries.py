"""Columns of the corpus queries compared with plain Python over a folder of made-up tables."""

import base64
import hashlib
import re
import zlib
from collections import Counter

from newsgrid.llm import queries
from test_personal_data import by_expressions

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return sorted(map(tuple, rows), key=lambda r: (r[0] is not None, r[0]))


def results(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(*columns).collect()}


def test_repeated_passages(spark, folder):
    seen, wanted = set(), {}
    for key, text in texts(spark, folder):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i:i + 100])
        runs = sum(i - 1 not in gone for i in gone)
        wanted[key] = len(data), len(gone), runs, sha(bytes(b for i, b in enumerate(data) if i not in gone))
    assert results(queries.repeated_passages(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == wanted


def test_benchmark_contamination(spark, folder):
    items = spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    wanted = {}
    for key, text in texts(spark, folder):
        own, hit, ids = words(text), set(), set()
        for item_id, passage in items:
            looked = words(passage)
            n = min(13, len(looked))
            windows = {tuple(looked[i:i + n]) for i in range(len(looked) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    ids.add(str(item_id))
        wanted[key] = len(own), len(hit), len(ids), sha(",".join(sorted(ids))), bool(hit) and 20 * len(hit) >= len(own)
    found = results(queries.benchmark_contamination(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert found == wanted
    assert sum(w[4] for w in wanted.values()) == 4


def test_personal_data(spark, folder):
    wanted = {}
    for key, text in texts(spark, folder):
        spans = by_expressions(text or "")
        counts = Counter(s[0] for s in spans)
        wanted[key] = *(counts[k] for k in ("email", "ip", "card", "phone")), sha(",".join(f"{k}:{a}:{b}" for k, a, b in spans))
    found = results(queries.personal_data_spans(spark, folder), "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
    assert {k: v[:-1] for k, v in found.items()} == wanted
    assert found[100][-1] == "email:5:13,ip:58:66,card:33:52,phone:17:31"


def test_license_labels(spark, folder):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    wanted = {}
    for key, text in texts(spark, folder):
        own = words(text)
        places = sorted((i, label) for p, label in phrases.items() for i in range(len(own)) if tuple(own[i:i + len(p)]) == p)
        wanted[key] = (len(own), len(places), places[0][0] if places else None, places[-1][0] if places else None,
                       ",".join(sorted({label for _, label in places})))
    found = results(queries.license_labels(spark, folder), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    assert {k: v[:-2] for k, v in found.items()} == wanted
    assert all(set(filter(None, v[4].split(","))) <= set(v[5].split(",")) and 0 <= v[6] <= 1 for v in found.values())


def test_page_archives(spark, folder):
    wanted, first = {}, {}
    for key, _, html in sorted(map(tuple, spark.read.parquet(f"{folder}/pages.parquet").collect())):
        data = (html or "").encode()
        original = first.setdefault(data, key)
        wanted[key] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if key == original else "revisit",
                       None if key == original else original)
    assert results(queries.page_archives(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == wanted


def test_url_verdicts(spark, folder):
    found = results(queries.url_verdicts(spark, folder), "page_id", "host", "path", "rule", "verdict")
    assert {k: found[k] for k in (4, 5, 9, 11)} == {
        4: ("a.org", "/fr/", "org/fr/", "allow"), 5: ("x.example.net", "/en/a", "example.net/en/", "allow"),
        9: ("example.com", "/de/", "example.com/de/", "block"), 11: ("a.net", "/", "net/", "block")}
    assert [found[k][:3] for k in (7, 8, 10)] == [("", "", None), ("", "", None), ("example.com", "/d", None)]


def test_learned_results_name_their_held_out_rows(spark, folder):
    ids = [key for key, _ in texts(spark, folder)]
    fold = {key: zlib.crc32(str(key).encode()) if key is not None else None for key in ids}
    languages = results(queries.document_language(spark, folder), "doc_id", "held_out", "lang_pred", "score")
    assert {k: v[0] for k, v in languages.items()} == {k: h is not None and h % 4 == 2 for k, h in fold.items()}
    assert {v[1] for v in languages.values()} <= {"en", "de", "und"} and all(0 <= v[2] <= 1 for v in languages.values())
    toxic = results(queries.document_toxicity(spark, folder), "doc_id", "held_out", "score", "predicted")
    assert {k: v[0] for k, v in toxic.items()} == {k: h is not None and h % 3 == 1 for k, h in fold.items()}
    assert all(v[2] == (v[1] >= 0.7) for v in toxic.values())


def test_quality_keeps_no_failed_document(spark, folder):
    found = results(queries.document_quality(spark, folder), "doc_id", "n_words", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert found[103] == (45, 0, 0, 45, True, False) and found[104][:5] == (13, 2, 1, 0, False)
    assert not any(v[4] and v[5] for v in found.values()) and len(found) == len(texts(spark, folder))


def test_near_copies(spark, folder):
    found = results(queries.near_copies(spark, folder), "doc_id", "class_id", "n_links")
    assert found[5] == (2, 1) and found[2] == (2, 1) and found[19] == (18, 0) and found[16] == (16, 0)
