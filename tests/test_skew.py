"""A hot document and a hot source holding a third of all mentions: results stay
exact, and AQE splits the hot join partition instead of giving it to one task."""

import contextlib
import io
import re
from collections import Counter

from feed_rows import feed_df
from newsgrid.operators import clean, themes, tone

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _mention(i, url, source):
    f = [str(i), "", "20180101000000", "1", source, url] + [""] * 7 + [str(i % 7 - 3), ""]
    return "\t".join(f)


def _doc(url, raw_themes):
    f = [""] * 26
    f[1], f[3], f[4], f[7] = "20180101000000", "x", url, raw_themes
    return "\t".join(f)


def test_hot_document_and_source(spark):
    # Mentions and documents made up for the test: one document and one source
    # carry a third of all mentions.
    lines = []
    for i in range(3000):
        if i % 3 == 0:
            lines.append(_mention(i, "hot", "wire"))
        else:
            lines.append(_mention(i, f"u{i % 400}", f"s{i % 50}"))
    docs = [_doc("hot", "A;B;A;")] + [_doc(f"u{j}", f"{'AB'[j % 2]};C{j % 5};") for j in range(400)]
    m = clean.clean_mentions(feed_df(spark, lines))
    g = clean.clean_gkg(feed_df(spark, docs, "20180101000000.c00.gkg.csv"))
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        fact = tone.mention_theme_fact(m, g, themes.top_themes(g, k=3), themes.top_sources(m, k=60))
        daily = tone.theme_daily_tone(fact)
        got = {r["Themes"]: r["count"] for r in daily.collect()}
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            daily.explain()
        plan = out.getvalue()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)

    # Brute force over the same made-up rows (their themes only need the digit rule).
    def pieces(d):
        return [p for p in (re.sub("[0-9]+", " ", t).strip(" ") for t in d.split("\t")[7].split(";")) if p]

    counts = Counter(t for d in docs for t in pieces(d))
    top = {t for t, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]}
    doc_themes = {d.split("\t")[4]: [t for t in pieces(d) if t in top] for d in docs}
    want = Counter()
    for ln in lines:
        f = ln.split("\t")
        for t in doc_themes.get(f[5], []):
            want[t] += 1
    assert got == dict(want)
    assert "SortMergeJoin" in plan and "skew=true" in plan
