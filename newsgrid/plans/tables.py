"""The news tables of one data folder, and the derived tables every job starts from.

A folder holds the raw feeds as ``<name>.parquet``.  ``NewsTables`` names the
cleaned and ranked views of them; each accessor returns a lazy DataFrame, so
a query only pays for the stages it uses and Catalyst prunes columns from the
feed scan up.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from newsgrid.operators import clean, events, themes, tone
from newsgrid.schemas import FEED_SUFFIXES, FEED_TABLES
from newsgrid.sources.feeds import read_feed_files, read_feed_table, read_table


class NewsTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def feed(self, name: str) -> DataFrame:
        return read_feed_table(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name))

    @property
    def mention_feed(self) -> DataFrame:
        return self.feed("mention_feed")

    @property
    def gkg_feed(self) -> DataFrame:
        return self.feed("gkg_feed")

    @property
    def event_feed(self) -> DataFrame:
        return self.feed("event_feed")

    @cached_property
    def mentions(self) -> DataFrame:
        return clean.clean_mentions(self.mention_feed)

    @cached_property
    def documents(self) -> DataFrame:
        return clean.clean_gkg(self.gkg_feed)

    @cached_property
    def events(self) -> DataFrame:
        return clean.clean_events(self.event_feed)

    @cached_property
    def latest_events(self) -> DataFrame:
        return clean.latest_events(self.event_feed)

    @cached_property
    def timed_mentions(self) -> DataFrame:
        return clean.mentions_with_time(self.mention_feed)

    @cached_property
    def source_first_mentions(self) -> DataFrame:
        return events.source_first_mentions(self.timed_mentions)

    @cached_property
    def top_themes(self) -> DataFrame:
        return themes.top_themes(self.documents)

    @cached_property
    def top_sources(self) -> DataFrame:
        return themes.top_sources(self.mentions)

    @cached_property
    def fact(self) -> DataFrame:
        return tone.mention_theme_fact(self.mentions, self.documents, self.top_themes, self.top_sources)

    @cached_property
    def theme_daily(self) -> DataFrame:
        return tone.theme_daily_tone(self.fact)


    @cached_property
    def spring(self) -> NewsTables:
        """The same tables over the folder's feeds of the following quarter, ``spring_mention_feed`` and so on."""
        return FeedTables(self.spark, {name: self.feed(f"spring_{table}") for name, table in FEED_TABLES.items()})


class FeedTables(NewsTables):
    """The same tables over feeds that the caller has read: ``mentions``, ``gkg`` and ``events``."""

    def __init__(self, spark: SparkSession, feeds: dict[str, DataFrame]):
        super().__init__(spark, "")
        self.feeds = {FEED_TABLES[name]: feed for name, feed in feeds.items()}

    def feed(self, name: str) -> DataFrame:
        return self.feeds[name]


class DeliveredTables(NewsTables):
    """The same tables over a folder of delivered text files; ``period`` is the start of their names, such as ``2018``."""

    def __init__(self, spark: SparkSession, root: str, period: str = ""):
        super().__init__(spark, root)
        self.period = period

    @property
    def spring(self) -> NewsTables:
        """The folder's own files, whose period the caller chooses."""
        return self

    def feed(self, name: str) -> DataFrame:
        return read_feed_files(self.spark, self.root, f"{self.period}*.{FEED_SUFFIXES[name]}.csv")
