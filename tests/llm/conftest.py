import pytest

#: Made-up documents with nulls, repeated rows and ids, empty and very long texts, copies and shared passages.
WORDS = [f"w{i * 7919 % 1000:03d}" for i in range(1000)]


def prose(seed, n):
    return " ".join(WORDS[(seed * 31 + i * i * 7 + i * seed) % 1000] for i in range(n))


SHARED = prose(99, 60)


def rows():
    base = prose(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    return [
        (5, base, "en", "a", 1), (2, near, "en", "a", 1), (7, base, "en", "b", 1), (7, base, "en", "b", 1),
        (3, prose(3, 80) + " " + SHARED + " " + prose(4, 30), "de", "b", 1), (9, prose(5, 40) + " " + SHARED, None, "b", 1),
        (9, "other text under the same id é", "de", None, 1), (None, prose(6, 50), "en", "a", None), (11, None, None, None, None),
        (12, "", "en", "a", 0), (13, " \n\t ", "en", "a", 3), (14, "ab" * 400, "en", "a", 800), (15, "ééé " * 200, "de", "a", 800),
        (16, prose(8, 30000), "en", "a", 1), (17, "12 34 !!", "en", "a", 8), (18, "one", "en", "a", 3), (19, "One!", "de", "a", 4),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """The made-up rows with further columns whose names clash with those that operators use."""
    from pyspark.sql import functions as F

    found = spark.createDataFrame(rows(), "doc_id long, text string, lang string, source string, n_chars long")
    return found.select("*", *(F.lit("x").alias(x) for x in ("row_key", "score", "host", "start", "spans", "position", "key")))


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("doc_id = -1")


@pytest.fixture(scope="session")
def folder(spark, odd_documents, tmp_path_factory):
    """All tables of a corpus; ids are unique, as results name documents by them."""
    path = str(tmp_path_factory.mktemp("corpus"))
    extra = [(100 + i, t, "en", f"h{i % 3}", 1) for i, t in enumerate([
        "mail a.b@c.de or +49 30 1234567, 4111 1111 1111 1111 from 10.0.0.1", "Licensed CC-BY, cc by. All rights reserved. All rights reserved",
        "GNU General Public License", "a b c d e " * 9, "one two three\none two three\n\nfour # $ five six seven eight"])]
    documents = odd_documents.where("doc_id is null or doc_id not in (7, 9)").unionByName(
        spark.createDataFrame(extra, "doc_id long, text string, lang string, source string, n_chars long"), allowMissingColumns=True)
    documents.write.parquet(f"{path}/documents.parquet")
    long = odd_documents.where("doc_id = 3").first()["text"].split()
    items = [(1, " ".join(long[5:25])), (20, "One"), (3, None), (4, "!!"), (15, " ".join(long[20:33]).upper()), (6, "not there at all")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, 1, int(i % 2)) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    pages = [(5, "http://x.example.net/en/a?b", "<p>é</p>"), (4, "https://A.org/fr/", "<p>é</p>"), (7, None, None), (8, "x", ""), (9, "http://example.com/de/#x", "z"),
             (10, "http://example.com/d", "y"), (11, "ftp://a.net/", "<p>é</p>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path
