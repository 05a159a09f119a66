"""How visitors use the site: visits, return days, paths between videos, shared audiences.

Every function takes access facts with ``ip, time, day, cms_type, cms_id, traffic``. A visitor
is an address, compared exactly, and a crawler may hold a large part of all rows, so no
step gathers one visitor's rows in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstats.operators.barrier import compute_once
from logstats.operators.topk import top_n_per_group
from logstats.plans.reports import UNPARSED_DAY, VIDEO, video_rows

# A longer break between two requests of a visitor starts a new session.
SESSION_BREAK_S = 30 * 60


def _seconds(time: str) -> Column:
    """A fact time as seconds since 1970 on the local clock, whatever the session's time zone."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time).cast("timestamp_ntz"))


def _with_slot(facts: DataFrame) -> DataFrame:
    """Facts whose time is known, with their half-hour slot.

    Two requests in one slot are never more than half an hour apart, so a slot lies in one session.
    """
    return facts.where(F.col("day") != UNPARSED_DAY).withColumn("slot", F.floor(_seconds("time") / SESSION_BREAK_S))


def _slot_sessions(slots: DataFrame) -> DataFrame:
    """``ip, slot, session``: the first time of the session that each slot of a visitor lies in.

    ``slots`` has one row per visitor and slot with its first and last time.
    """
    by_visitor = Window.partitionBy("ip").orderBy("slot")
    idle = _seconds("first") - F.lag(_seconds("last")).over(by_visitor)
    begins = F.when(F.coalesce(idle > SESSION_BREAK_S, F.lit(True)), F.col("first"))
    return slots.select("ip", "slot", begins.alias("begins")).select("ip", "slot", F.last("begins", True).over(by_visitor).alias("session"))


def visitor_sessions(facts: DataFrame) -> DataFrame:
    """Each visitor's sessions: ``ip, session_start, session_end, duration_s, requests, videos, traffic``.

    A request more than 30 minutes after the visitor's previous one starts a new session.
    Each half hour of a visitor is gathered once and added up per video; only these sums are joined to sessions.
    """
    video = F.when(F.col("cms_type") == VIDEO, F.col("cms_id")).alias("video")
    half_hours = _with_slot(facts).repartition("ip", "slot")
    sums = half_hours.groupBy("ip", "slot", video).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("requests"), F.sum("traffic").alias("traffic"))
    # both uses of the sums below read the same columns of the facts, so Spark makes and shuffles the facts once
    sums = compute_once(sums, pass_through=["ip", "slot"])
    sessions = _slot_sessions(sums.groupBy("ip", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    per_video = sums.join(sessions, ["ip", "slot"]).groupBy("ip", "session", "video").agg(
        F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("traffic").alias("traffic"))
    found = per_video.groupBy("ip", F.col("session").alias("session_start")).agg(
        F.max("last").alias("session_end"), F.sum("requests").alias("requests"), F.count("video").alias("videos"), F.sum("traffic").alias("traffic"))
    duration = (_seconds("session_end") - _seconds("session_start")).alias("duration_s")
    return found.select("ip", "session_start", "session_end", duration, "requests", "videos", "traffic")


def video_paths(facts: DataFrame) -> DataFrame:
    """Which video visitors open next in the same session: ``cms_id, next_id, times, share``.

    ``next_id`` is null for the last video of a session. Repeats of a video in a row are one
    step. Rows are put in order within minutes; the last row of a minute takes its successor from the
    visitor's next minute with a video in that session.
    """
    timed = _with_slot(facts)
    sessions = _slot_sessions(timed.groupBy("ip", "slot").agg(F.min("time").alias("first"), F.max("time").alias("last")))
    opened = video_rows(timed).select("ip", "slot", F.substring("time", 1, 16).alias("minute"), "time", "cms_id").distinct()
    minutes = opened.groupBy("ip", "slot", "minute").agg(F.min(F.struct("time", "cms_id"))["cms_id"].alias("first_id"))
    in_session = Window.partitionBy("ip", "session").orderBy("minute")
    following = minutes.join(sessions, ["ip", "slot"]).select("ip", "minute", F.lead("first_id").over(in_session).alias("next_minute_id"))
    in_minute = Window.partitionBy("ip", "minute").orderBy("time", "cms_id")
    steps = opened.select("ip", "minute", "cms_id", F.lead("cms_id").over(in_minute).alias("next_id")).join(following, ["ip", "minute"])
    steps = steps.select("cms_id", F.coalesce("next_id", "next_minute_id").alias("next_id")).where(~F.col("cms_id").eqNullSafe(F.col("next_id")))
    times = steps.groupBy("cms_id", "next_id").agg(F.count(F.lit(1)).alias("times"))
    share = F.col("times") / F.sum("times").over(Window.partitionBy("cms_id"))
    return times.select("cms_id", "next_id", "times", share.alias("share"))


def visitor_retention(facts: DataFrame) -> DataFrame:
    """Of the visitors first seen on a day, how many came back how many days later.

    ``cohort_day, days_after, visitors, cohort_size, share``. Each visitor is reduced to the set of its
    days, which is built in every task before anything moves and never outgrows the calendar.
    """
    date = F.unix_date(F.to_date("day", "yyyyMMdd"))
    active = facts.where(F.col("day") != UNPARSED_DAY).groupBy("ip").agg(F.collect_set(date).alias("dates"))
    returns = active.select(F.array_min("dates").alias("first"), F.explode("dates").alias("date"))
    counted = returns.groupBy("first", (F.col("date") - F.col("first")).alias("days_after")).agg(F.count(F.lit(1)).alias("visitors"))
    size = F.max(F.when(F.col("days_after") == 0, F.col("visitors"))).over(Window.partitionBy("first"))
    counted = counted.select("*", size.alias("cohort_size"))
    cohort = F.date_format(F.date_from_unix_date("first"), "yyyyMMdd").alias("cohort_day")
    return counted.select(cohort, "days_after", "visitors", "cohort_size", (F.col("visitors") / F.col("cohort_size")).alias("share"))


def trending_videos(facts: DataFrame, n: int = 10) -> DataFrame:
    """Each day, the ``n`` videos whose visits rose most against their average of the seven days before.

    ``day, rank, cms_id, visits, week_before, rise``. Days without a full week before them are left out.
    Rises are compared as whole numbers (seven times the rise), so rounding never decides a rank.
    """
    date = F.unix_date(F.to_date("day", "yyyyMMdd"))
    visits = video_rows(facts).where(F.col("day") != UNPARSED_DAY).groupBy("day", "cms_id").agg(F.count(F.lit(1)).alias("visits"))
    week = Window.partitionBy("cms_id").orderBy("date").rangeBetween(-7, -1)
    dated = visits.withColumn("date", date)
    first = dated.agg(F.min("date").alias("first_date"))
    compared = dated.withColumn("week_before", F.coalesce(F.sum("visits").over(week), F.lit(0)))
    risen = compared.withColumn("rise7", 7 * F.col("visits") - F.col("week_before")).where("rise7 > 0")
    full = risen.join(F.broadcast(first), F.col("date") >= F.col("first_date") + 7)
    ranked = top_n_per_group(full, ["day"], [F.desc("rise7"), F.asc("cms_id")], n)
    return ranked.select("day", "rank", "cms_id", "visits", "week_before", (F.col("rise7") / 7).alias("rise"))


# Visitors of more videos than this are compared block by block, not by listing their pairs of videos.
BUSY_VISITOR_VIDEOS = 200
# Sides of a block: kinds of videos, and crawlers.
_CELL = 1000
_CRAWLERS = 2048
# Videos with two numbers each that fit into every executor's memory several times over.
_BROADCAST_VIDEOS = 1_000_000


def related_videos(facts: DataFrame, n: int = 10, busy: int = BUSY_VISITOR_VIDEOS) -> DataFrame:
    """For every video, the ``n`` others with the most similar audience: ``cms_id, rank, related_id, shared, similarity``.

    ``shared`` counts visitors of both videos, ``similarity`` divides it by the visitors of either.

    A visitor of at most ``busy`` videos gives every pair of them one shared visitor. For the few busier
    ones, crawlers above all, videos opened by the same crawlers are of one kind, and crawlers are counted once for
    each two kinds. Videos of a kind differ only in the size of their audience, so just the ``n + 1`` with the
    smallest can be among another video's best by crawlers alone. Needs a checkpoint folder.
    """
    opened = video_rows(facts).select("ip", "cms_id").distinct().checkpoint()
    lists = opened.groupBy("ip").agg(F.count(F.lit(1)).alias("videos"))
    crawlers = lists.where(F.col("videos") > busy).select("ip", F.monotonically_increasing_id().alias("crawler")).checkpoint()
    crawled = opened.join(crawlers, "ip").select("cms_id", "crawler")

    # equal sets of crawlers have equal marks of 128 bits
    marks = [F.bit_xor(F.xxhash64("crawler")).alias("mark"), F.bit_xor(F.xxhash64("crawler", F.lit("again"))).alias("mark_again")]
    marked = crawled.groupBy("cms_id").agg(*marks)
    kinds = marked.groupBy("mark", "mark_again").agg(F.min("cms_id").alias("kind"))
    audience = opened.groupBy("cms_id").agg(F.count(F.lit(1)).alias("visitors"))
    videos = audience.join(marked.join(kinds, ["mark", "mark_again"]).select("cms_id", "kind"), "cms_id", "left").checkpoint()
    both = _shared_crawlers(crawled.join(videos.where("cms_id = kind").select("cms_id", "kind"), "cms_id"), crawlers.count()).checkpoint()

    small = videos.count() <= _BROADCAST_VIDEOS
    one = F.broadcast(videos) if small else videos
    other = one.select(F.col("cms_id").alias("related_id"), F.col("visitors").alias("related_visitors"), F.col("kind").alias("related_kind"))

    ordinary = opened.join(crawlers, "ip", "left_anti").groupBy("ip").agg(F.collect_set("cms_id").alias("ids"))
    pairs = ordinary.select("ids", F.explode("ids").alias("cms_id")).select("cms_id", F.explode("ids").alias("related_id")).where("cms_id < related_id")
    pairs = pairs.groupBy("cms_id", "related_id").agg(F.count(F.lit(1)).alias("by_ordinary")).join(one, "cms_id").join(other, "related_id")
    # without crawlers on both sides there is no upper kind; such pairs are spread by their video
    crawled_both = F.col("kind").isNotNull() & F.col("related_kind").isNotNull()
    low, high = F.least("kind", "related_kind"), F.greatest("kind", "related_kind")
    pairs = pairs.withColumns({"low": F.when(crawled_both, low).otherwise(F.col("cms_id")), "high": F.when(crawled_both, high)}).join(both, ["low", "high"], "left")
    shared = F.col("by_ordinary") + F.coalesce("crawlers", F.lit(0))
    linked = _both_ways(pairs.select("cms_id", "related_id", shared.alias("shared"), (F.col("visitors") + F.col("related_visitors")).alias("total")), "cms_id", "related_id")

    smallest = top_n_per_group(videos.where("kind is not null"), ["kind"], [F.asc("visitors"), F.asc("cms_id")], n + 1)
    smallest = smallest.select(F.col("kind").alias("high"), F.col("cms_id").alias("related_id"), F.col("visitors").alias("related_visitors"))
    each_way = _both_ways(both.where("low < high"), "low", "high").unionByName(both.where("low = high"))
    alike = each_way.join(F.broadcast(smallest) if small else smallest, "high").join(one.withColumnRenamed("kind", "low"), "low").where("cms_id != related_id")
    by_crawlers = alike.select("cms_id", "related_id", F.col("crawlers").alias("shared"), (F.col("visitors") + F.col("related_visitors")).alias("total"))

    # a pair may be in both lists; the one by crawlers alone then has fewer shared visitors
    best = _most_similar(linked, n).unionByName(_most_similar(by_crawlers, n))
    best = best.groupBy("cms_id", "related_id").agg(F.max("shared").alias("shared"), F.first("total").alias("total"))
    return _most_similar(best, n).select("cms_id", "rank", "related_id", "shared", "similarity")


def _most_similar(pairs: DataFrame, n: int) -> DataFrame:
    """The ``n`` best of each video's pairs; ``total`` adds up the visitors of both videos."""
    alike = pairs.withColumn("similarity", F.col("shared") / (F.col("total") - F.col("shared")))
    return top_n_per_group(alike, ["cms_id"], [F.desc("similarity"), F.asc("related_id")], n)


def _both_ways(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Every pair as it is and turned round."""
    ways = F.array(F.struct(F.col(a).alias(a), F.col(b).alias(b)), F.struct(F.col(b).alias(a), F.col(a).alias(b)))
    return pairs.select(*(c for c in pairs.columns if c not in (a, b)), F.inline(ways))


def _shared_crawlers(crawled: DataFrame, n_crawlers: int) -> DataFrame:
    """``low, high, crawlers``: how many crawlers opened both of two kinds of videos, for all kinds that share any.

    Kinds are dealt into blocks and crawlers into groups; a task counts one group for two blocks.
    """
    blocks = -(-crawled.select("kind").distinct().count() // _CELL) or 1
    groups = -(-n_crawlers // _CRAWLERS) or 1
    dealt = crawled.select("kind", "crawler", F.pmod(F.hash("kind"), F.lit(blocks)).alias("block"), F.pmod(F.hash("crawler"), F.lit(groups)).alias("group"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    cells = dealt.select("group", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"), "block", "kind", "crawler")
    counted = cells.groupBy("group", "row", "column").applyInPandas(_count_cell, "low long, high long, crawlers long")
    return counted.groupBy("low", "high").agg(F.sum("crawlers").alias("crawlers"))


def _count_cell(seen: pd.DataFrame) -> pd.DataFrame:
    """Crawlers shared by each kind of the cell's row and each of its column."""
    crawler, names = pd.factorize(seen["crawler"])

    def marks(side: str) -> tuple[np.ndarray, np.ndarray]:
        here = (seen["block"] == seen[side]).to_numpy()
        kinds, place = np.unique(seen["kind"].to_numpy()[here], return_inverse=True)
        opened = np.zeros((len(kinds), len(names)), np.float32)
        opened[place, crawler[here]] = 1
        return kinds, opened

    (rows, left), (columns, right) = marks("row"), marks("column")
    shared = left @ right.T
    if seen["row"].iloc[0] == seen["column"].iloc[0]:
        shared = np.triu(shared)  # both sides are the same kinds
    i, j = np.nonzero(shared)
    return pd.DataFrame({"low": np.minimum(rows[i], columns[j]), "high": np.maximum(rows[i], columns[j]), "crawlers": shared[i, j].astype(np.int64)})
