"""The corpus operators applied to a data folder.

Every function takes a session and a folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``, works on whole
tables and returns one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgrid.llm import (fm_index, host_rules, jaccard, language, licenses, packing, personal_data, repeats, toxicity,
                          url_reputation, warc)
from newsgrid.llm.text import crc32_fold
from newsgrid.plans import storage

URL_RULES = (
    url_reputation.Rule("block", "net"),
    url_reputation.Rule("allow", "example.net", "/en/"),
    url_reputation.Rule("block", "example.com", "/de/"),
    url_reputation.Rule("allow", "org", "/fr/"),
)
TOXIC = 0.7


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from each document because a 100-byte string around them occurred earlier."""
    found = repeats.remove_repeats(read(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"), "removed")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives with repeated payloads as revisits, as the archives give them back."""
    path = storage.new_run_dir(spark, "warc")
    warc.write_archives(read(spark, folder, "pages"), path)
    return warc.restore_revisits(warc.read_archives(spark, path, payloads=False)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a fourth of the documents is held out from training."""
    documents = read(spark, folder, "documents")
    held_out = crc32_fold("doc_id", 4) == 2
    model = language.train(documents.where(F.coalesce(~held_out, F.lit(False))).select("text", "lang"))
    found = language.identify(documents, model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous")


def contamination_columns() -> list[Column]:
    """Word and item counts of found passages; a document is contaminated if a twentieth of its words is."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return [F.col("n_words"), hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
            F.sha2(F.array_join(F.array_sort("item_ids"), ",").cast("binary"), 256).alias("items_sha256"),
            ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated")]


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 13-word windows of benchmark items, and of how many items."""
    found = fm_index.find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", *contamination_columns(), "spans")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether it is kept, given its own and its host's record."""
    found = host_rules.judge(read(spark, folder, "documents"))
    return found.select("doc_id", *host_rules.MEASURES, "base_failed", "kept", "host_failure_rate")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies of each document and its number of links to different texts."""
    return jaccard.similar_documents(read(spark, folder, "documents")).select("doc_id", "class_id", "n_links", "n_copies")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens; the tokenizer lies in the folder ``TOKENIZER_DIR`` names."""
    return pack_documents(read(spark, folder, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    found = packing.pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices found in each document."""
    found = licenses.scan(read(spark, folder, "documents"))
    exact, loose = F.filter("spans", lambda s: s["exact"]), F.filter("spans", lambda s: ~s["exact"])

    def labels(spans: Column | str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select("doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
                        F.array_min(F.transform(exact, lambda s: s["first_word"])).alias("first_word"),
                        F.array_max(F.transform(exact, lambda s: s["first_word"])).alias("last_word"),
                        labels(exact).alias("base_labels"), labels("spans").alias("labels"),
                        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
                        loose.alias("notices"))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """``host, bad`` of each page: bad if its visible text has under 50 words or a symbol for every fifth word."""
    seen = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->", " "), "<[^>]*>", " ")
    n_words = F.size(F.split(F.trim(F.regexp_replace(seen, r"\s+", " ")), " "))
    n_symbols = F.length(F.regexp_replace(seen, r"[^#*$%&|<>]+", ""))
    return pages.select(url_reputation.host_of(F.col("url")).alias("host"), ((n_words < 50) | (5 * n_symbols > n_words)).alias("bad"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by the first fitting rule or its host's record of bad pages."""
    pages = read(spark, folder, "pages")
    return url_reputation.judge(pages, page_outcomes(pages), URL_RULES)


def toxicity_scores(documents: DataFrame, folder: str) -> DataFrame:
    """Scores of ``documents`` by a model of the folder's labelled documents; a third of those is held out."""
    spark = documents.sparkSession
    learned = F.coalesce(crc32_fold("doc_id", 3) != 1, F.lit(False))
    model = toxicity.train(read(spark, folder, "documents"), read(spark, folder, "labels").where(learned))
    return toxicity.score(documents, model)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, and the sentences that make it toxic."""
    found = toxicity_scores(read(spark, folder, "documents"), folder)
    return found.select("doc_id", F.coalesce(crc32_fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
                        (F.col("score") >= TOXIC).cast("int").alias("predicted"), "sentences")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses, card, phone and account numbers in each document; the digest covers the first four kinds."""
    found = personal_data.find_personal_data(read(spark, folder, "documents"))
    base = ("email", "ip", "card", "phone")

    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base), F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*base))).cast("binary"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
