"""Tone of themes, sources, days and events.

The central table is the mention-theme fact: one row per theme occurrence of
each document that a leading source mentions, restricted to leading themes.
Plan shape, for any input size:

* mentions are cut to leading sources first, by a broadcast semi-join against
  a ranking of at most k rows, so the join shuffles only mentions that can
  contribute;
* the theme cut is applied to each document row before the join, as a hash
  lookup in the ranking (at most k values), so the document side shuffles one
  short array of leading themes per document row, and the themes are exploded
  after the join.

AQE's skew-join handling splits a document that a third of all mentions point
at across tasks, so a hot key does not serialise the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgrid.functions.parsing import parse_stamp, theme_pieces
from newsgrid.operators.themes import keep_top, ranked_values
from newsgrid.schemas import EVENT_COLUMNS

FACT_COLUMNS = ["MentionTimeDate", "MentionSourceName", "MentionDocTone", "Themes"]


def mention_document_pairs(mentions: DataFrame, documents: DataFrame,
                           mention_columns: list[str]) -> DataFrame:
    """Inner join of mentions to document rows on the document URL.

    Repeated documents or mentions multiply pairs; NULL keys never match.
    Only the join key, the theme list and ``mention_columns`` are carried.
    """
    m = mentions.where(F.col("MentionIdentifier").isNotNull()).select("MentionIdentifier", *mention_columns)
    d = documents.where(F.col("DocumentIdentifier").isNotNull()).select("DocumentIdentifier", "Themes")
    return m.join(d, m.MentionIdentifier == d.DocumentIdentifier, "inner")


def leading_theme_documents(documents: DataFrame, top_themes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Document rows reduced to their leading-theme occurrences, repeats kept.

    The ranking holds at most k values, so it is applied as a literal set that
    Spark evaluates as a hash lookup per theme piece (``INSET``).  Each row
    then carries only its leading themes, so the document side of the big join
    shuffles short arrays instead of full theme lists.  Rows whose array is
    empty or NULL are not filtered here: a filter on the derived array would be
    pushed below the projection and evaluate the theme normalisation twice;
    the explode after the join drops them instead.
    """
    leading = ranked_values(top_themes, "Themes")
    lead = F.filter(theme_pieces("Themes"), lambda t: t.isin(leading))
    return (documents.where(F.col("DocumentIdentifier").isNotNull())
                     .select("DocumentIdentifier", *keep, lead.alias("lead")))


def mention_theme_fact(mentions: DataFrame, documents: DataFrame, top_themes: DataFrame, top_sources: DataFrame,
                       keep_mention: tuple[str, ...] = (), keep_document: tuple[str, ...] = ()) -> DataFrame:
    """Mention-theme pairs for leading themes in leading sources, with the named further columns of either side."""
    m = (keep_top(mentions, top_sources, "MentionSourceName")
         .where(F.col("MentionIdentifier").isNotNull())
         .select("MentionIdentifier", "MentionTimeDate", "MentionSourceName", "MentionDocTone", *keep_mention))
    d = leading_theme_documents(documents, top_themes, keep_document)
    pairs = m.join(d, m.MentionIdentifier == d.DocumentIdentifier, "inner")
    return pairs.select("MentionTimeDate", "MentionSourceName", "MentionDocTone", *keep_mention, *keep_document,
                        F.explode("lead").alias("Themes"))


def fact_preview(fact: DataFrame, n: int = 1000) -> DataFrame:
    """Any ``n`` fact rows, for a first look; the limit is the point of this operator."""
    return fact.limit(n)


def tone_measures(tone: str = "MentionDocTone") -> list[Column]:
    """Row count (NULL tones included) and the mean of non-NULL tones."""
    return [F.count(F.lit(1)).alias("count"), F.avg(tone).alias("AvgTone")]


def theme_daily_tone(fact: DataFrame) -> DataFrame:
    """Mentions and average tone per theme and mention day."""
    return fact.groupBy("Themes", "MentionTimeDate").agg(*tone_measures())


def arrival_seconds(source_file: str = "source_file") -> Column:
    """When a feed file arrived, in seconds since 1970: the stamp its name starts with, NULL if that is no time."""
    return F.unix_seconds(parse_stamp(F.substring(source_file, 1, 14)))


def theme_tone_as_known(fact: DataFrame) -> DataFrame:
    """Daily theme tone from what had arrived when the day ended, beside the final figures.

    ``fact`` also carries ``mention_arrival`` and ``document_arrival`` in seconds
    since 1970.  A pair was known in time if both its lines had arrived by the
    midnight (UTC) that ends the mention day; a NULL arrival is never in time.
    """
    midnight = (F.unix_date("MentionTimeDate").cast("long") + 1) * 86400
    in_time = (F.col("mention_arrival") <= midnight) & (F.col("document_arrival") <= midnight)
    return (fact.where(F.col("MentionTimeDate").isNotNull()).groupBy("Themes", "MentionTimeDate")
                .agg(F.count_if(in_time).alias("known_count"),
                     F.avg(F.when(in_time, F.col("MentionDocTone"))).alias("known_AvgTone"), *tone_measures()))


def theme_source_daily_tone(fact: DataFrame) -> DataFrame:
    """Mentions and average tone per theme, mention day and source."""
    return (fact.groupBy("Themes", "MentionTimeDate", "MentionSourceName").agg(*tone_measures())
                .select("Themes", "MentionTimeDate", "MentionSourceName", "count", "AvgTone"))


def theme_source_day_partials(fact: DataFrame) -> DataFrame:
    """Per theme, day and source: rows, tone sum and non-NULL tone count.

    Both daily tone tables follow from these partials, so the fact table is
    scanned and shuffled once.  Averages must be rebuilt from sums and non-NULL
    counts: averaging per-source averages weighted by row counts would be wrong
    whenever some tones are NULL.
    """
    return fact.groupBy("Themes", "MentionTimeDate", "MentionSourceName").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("MentionDocTone").alias("tone_sum"),
        F.count("MentionDocTone").alias("tone_n"),
    )


def source_daily_from_partials(partials: DataFrame) -> DataFrame:
    """Theme-source-day tone from its partials."""
    return partials.select("Themes", "MentionTimeDate", "MentionSourceName", F.col("n").alias("count"),
                           (F.col("tone_sum") / F.col("tone_n")).alias("AvgTone"))


def daily_from_partials(partials: DataFrame) -> DataFrame:
    """Theme-day tone by summing the per-source partials over sources."""
    return (partials.groupBy("Themes", "MentionTimeDate")
                    .agg(F.sum("n").alias("count"), (F.sum("tone_sum") / F.sum("tone_n")).alias("AvgTone")))


def event_avg_tone(mentions: DataFrame) -> DataFrame:
    """Average tone of each event over all of its mentions."""
    return mentions.groupBy("GLOBALEVENTID").agg(F.avg("MentionDocTone").alias("EventAvgTone"))


def join_event_tone(events: DataFrame, event_tone: DataFrame) -> DataFrame:
    """Events with their average mention tone; events without mentions drop out.

    ``event_tone`` is already one row per event, so the join never multiplies
    event rows; the aggregate runs before the join, which shrinks the mention
    side from one row per mention to one row per event.
    """
    e = events.where(F.col("GLOBALEVENTID").isNotNull())
    t = event_tone.where(F.col("GLOBALEVENTID").isNotNull())
    return e.join(t, "GLOBALEVENTID", "inner").select(*EVENT_COLUMNS, "EventAvgTone")


def top_events(events: DataFrame, mentions: DataFrame, k: int = 1000) -> DataFrame:
    """The ``k`` events with the largest feed mention count, with their mention tone.

    Ranking happens after the join: taking the top events first would keep
    events that the inner join later removes.
    """
    joined = join_event_tone(events, event_avg_tone(mentions))
    return joined.orderBy(F.col("NumMentions").desc_nulls_last(), F.col("GLOBALEVENTID").asc()).limit(k)
