"""Cleans a document table for language-model training and packs it into sequences.

``STAGES`` run in order; each takes the documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgrid.llm import fm_index, jaccard, queries, repeats
from newsgrid.llm.text import stored


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document's row key next to all its columns in ``row``, where their names meet no others."""
    return docs.select(jaccard.row_key().alias("key"), F.struct("*").alias("row"))


def _texts(docs: DataFrame) -> DataFrame:
    return _keyed(docs).select(F.col("key").alias("doc_id"), F.col("row.text").alias("text"))


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` but for those whose row key is a ``doc_id`` of ``found``."""
    return _keyed(docs).join(found.select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents whose toxicity is at least 0.7.

    Null and empty texts stay, repeated rows stay or go together, and all columns
    are kept as they are.
    """
    return _without(docs, queries.toxicity_scores(_texts(docs), sf_dir).where(F.col("score") >= queries.TOXIC))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each class of near copies, with all its columns.

    Of repeated rows one stays; null and empty texts are near copies of nothing else.
    """
    return jaccard.keep_one(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 100 bytes and more that occurred earlier; parts of a character at a cut go as well.

    Documents of which nothing is left go; those that were null or empty before
    stay.  Repeated rows count as one document and are cut alike.  A column
    ``n_chars`` follows the new text; all others are kept as they are.
    """
    found = repeats.remove_repeats(docs).where(F.size("removed") > 0).select(F.col("row_key").alias("key"), "kept").distinct()
    rows = _keyed(docs).join(found, "key", "left").where("kept is null or length(kept) > 0")
    text = repeats.whole_characters("kept")
    changed = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return rows.select(F.when(F.col("kept").isNull(), F.col("row")).otherwise(changed).alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents of which a twentieth or more repeats benchmark items.

    Null and empty texts stay, repeated rows stay or go together, and all columns
    are kept as they are.
    """
    found = fm_index.find_passages(_texts(docs), queries.read(spark, sf_dir, "benchmark"))
    return _without(docs, found.select("doc_id", *queries.contamination_columns()).where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the remaining documents in training sequences of 2048 tokens."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next reads it."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
