"""Reports on what happens within and between listening sessions.

An event is a distinct ``(sessionId, itemInSession)``; its rows are copies of each other. Long
sessions are handled in blocks of item numbers, so a session that owns a large share of the log
is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.keys import sequence_key
from starforge.functions.time import epoch_to_timestamp
from starforge.models.music import HOUR_MS, PLAY_PAGE, play_events, plays

#: Item numbers of a session that one task orders.
ITEM_BLOCK = 4096
#: Artists of a session that are paired with each other in one task.
ARTIST_BLOCK = 256


def song_at_thumbs_up(log: DataFrame, item_block: int = ITEM_BLOCK) -> DataFrame:
    """The song that was playing at each Thumbs Up: the latest play before it in its session.

    Events are ordered within blocks of item numbers. The last play of each block, one row, is handed on to the
    blocks after it, so no Thumbs Up is paired with more than one play.
    """
    events = log.where(F.col("page").isin(PLAY_PAGE, "Thumbs Up")).dropDuplicates(["sessionId", "itemInSession"])
    play = F.when(F.col("page") == PLAY_PAGE, F.struct(F.col("itemInSession").alias("play_item"), "artist", "song"))
    events = events.select("sessionId", "itemInSession", "page", play.alias("play"),
                           F.floor(F.col("itemInSession") / item_block).alias("block"))
    before = Window.partitionBy("sessionId", "block").orderBy("itemInSession").rowsBetween(Window.unboundedPreceding, -1)
    liked = events.withColumn("in_block", F.last("play", ignorenulls=True).over(before)).where("page = 'Thumbs Up'")
    blocks = events.groupBy("sessionId", "block").agg(F.max_by("play", F.when(F.col("play").isNotNull(), F.col("itemInSession"))).alias("play"))
    earlier = Window.partitionBy("sessionId").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("sessionId", "block", F.last("play", ignorenulls=True).over(earlier).alias("before_block"))
    playing = F.coalesce("in_block", "before_block")
    return liked.join(blocks, ["sessionId", "block"]).select(
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        playing["play_item"].alias("play_item"), playing["artist"].alias("artist"), playing["song"].alias("song"))


SONG_AT_THUMBS_UP_SQL = """
WITH e AS (SELECT DISTINCT ON (sessionId, itemInSession) * FROM log_data)
SELECT t.sessionId AS session_id, t.itemInSession AS item_in_session, p.itemInSession AS play_item, p.artist, p.song
FROM (SELECT * FROM e WHERE page = 'Thumbs Up') t
ASOF LEFT JOIN (SELECT * FROM e WHERE page = 'NextSong') p
  ON t.sessionId = p.sessionId AND t.itemInSession > p.itemInSession
"""


def peak_concurrent_sessions(log: DataFrame) -> DataFrame:
    """The most sessions open at one instant of each UTC hour. A session is open from its first to its last event.

    Sessions add one where they start and take it away just after they end. These changes are added up per millisecond,
    then run through hour by hour, so an hour is at most 3.6 million rows whatever the number of sessions. The number
    still open at an hour's end is carried on, also through hours without any event.
    """
    spans = log.groupBy("sessionId").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    edges = F.array(F.struct(F.col("first").alias("ts"), F.lit(1).alias("change")), F.struct((F.col("last") + 1).alias("ts"), F.lit(-1).alias("change")))
    changes = spans.select(F.inline(edges)).groupBy("ts").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("hour", F.floor(F.col("ts") / HOUR_MS))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0))
    hours = changes.withColumn("open", running).groupBy("hour").agg(
        F.sum("change").alias("total"), F.max("open").alias("highest"), F.min("ts").alias("first"))
    # One row an hour from here on.
    order = Window.orderBy("hour")
    carried = F.coalesce(F.sum("total").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = hours.select("*", carried.alias("carried"), F.coalesce(F.lead("hour").over(order), F.col("hour") + 1).alias("next"))
    # What is carried in counts by itself unless a change falls on the hour's first instant.
    at_start = F.when(F.col("first") > F.col("hour") * HOUR_MS, F.lit(0))
    peak = F.when(F.col("each") == F.col("hour"), F.col("carried") + F.greatest("highest", at_start)).otherwise(F.col("carried") + F.col("total"))
    hours = hours.withColumn("each", F.explode(F.sequence("hour", F.col("next") - 1)))
    return hours.select(epoch_to_timestamp(F.col("each") * HOUR_MS, "ms").alias("hour_start"), peak.alias("peak_sessions")).where("peak_sessions > 0")


PEAK_CONCURRENT_SESSIONS_SQL = """
WITH s AS (SELECT sessionId, min(ts) AS a, max(ts) AS b FROM log_data GROUP BY sessionId),
hours AS (SELECT DISTINCT unnest(range(a // 3600000, b // 3600000 + 1)) AS h FROM s),
instants AS (SELECT h, h * 3600000 AS t FROM hours UNION SELECT a // 3600000, a FROM s)
SELECT make_timestamp(h * 3600000000) AS hour_start, max(n) AS peak_sessions
FROM (SELECT h, t, count(*) AS n FROM instants JOIN s ON s.a <= t AND s.b >= t GROUP BY h, t)
GROUP BY h
"""


def page_paths(log: DataFrame, pages: Sequence[str], item_block: int = ITEM_BLOCK) -> DataFrame:
    """How many sessions reach each step of a page sequence; other events may lie between the steps.

    The sequence is an automaton whose state is the number of steps done. Each block of a session's events is turned into
    the state that it leads to from every state, and a session's blocks are then run through in order.
    """
    steps = F.array(*map(F.lit, pages))
    events = log.where(F.col("page").isin(*pages)).dropDuplicates(["sessionId", "itemInSession"])
    blocks = events.groupBy("sessionId", F.floor(F.col("itemInSession") / item_block).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("itemInSession", "page"))).alias("events"))
    follow = lambda state, event: state + F.when(F.get(steps, state) == event["page"], 1).otherwise(0)
    leads = F.transform(F.sequence(F.lit(0), F.lit(len(pages))), lambda state: F.aggregate("events", state, follow))
    sessions = blocks.select("sessionId", F.struct("block", leads.alias("leads")).alias("part")).groupBy("sessionId").agg(
        F.array_sort(F.collect_list("part")).alias("parts"))
    done = F.aggregate("parts", F.lit(0), lambda state, part: F.get(part["leads"], state))
    reached = sessions.select(done.alias("done")).where("done > 0").select(F.explode(F.sequence(F.lit(1), F.col("done"))).alias("step"))
    counts = reached.groupBy("step").agg(F.count("*").alias("sessions"))
    named = log.sparkSession.createDataFrame([*enumerate(pages, 1)], "step int, page string")
    return named.join(counts, "step", "left").select("step", "page", F.coalesce("sessions", F.lit(0)).alias("sessions"))


UPGRADE_PATHS_SQL = """
WITH one AS (SELECT sessionId, min(itemInSession) AS i FROM log_data WHERE page = 'Roll Advert' GROUP BY 1),
two AS (SELECT sessionId, min(itemInSession) AS i FROM log_data JOIN one USING (sessionId)
        WHERE page = 'Upgrade' AND itemInSession > one.i GROUP BY 1),
three AS (SELECT DISTINCT sessionId FROM log_data JOIN two USING (sessionId)
          WHERE page = 'Submit Upgrade' AND itemInSession > two.i)
SELECT 1 AS step, 'Roll Advert' AS page, (SELECT count(*) FROM one) AS sessions
UNION ALL SELECT 2, 'Upgrade', (SELECT count(*) FROM two)
UNION ALL SELECT 3, 'Submit Upgrade', (SELECT count(*) FROM three)
"""


def _numbered_artists(log: DataFrame) -> DataFrame:
    """Every played artist with its place in the order of names, so that numbers can stand for names and sort as they do."""
    names = plays(log).where("artist is not null").select("artist").distinct()
    return sequence_key(names, ["artist"], F.substring("artist", 1, 5), name="number").select("artist", F.col("number").cast("int").alias("number"))


def _most_shared(log: DataFrame, numbers: DataFrame, n: int, artist_block: int = ARTIST_BLOCK) -> DataFrame:
    """For the number of each artist, those of the ``n`` artists played in the most sessions with it.

    Each two artists of a session are counted once. The artists of a long session are dealt into parts, and every two
    parts meet in a task of their own. A pair is one long, as there are far more pairs than plays.
    """
    heard = plays(log).select("sessionId", "artist").join(numbers, "artist").select("sessionId", "number").distinct()
    sizes = heard.groupBy("sessionId").agg((F.floor(F.count("*") / artist_block) + 1).cast("int").alias("parts"))
    dealt = heard.join(sizes, "sessionId").withColumn("part", F.pmod(F.xxhash64("number"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    part = lambda c: F.collect_list(F.when(c, F.col("number")))
    low, high = F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    met = dealt.groupBy("sessionId", low, high).agg(
        part(F.col("part") <= F.col("other")).alias("some"), part(F.col("part") >= F.col("other")).alias("others"))
    # Within one part every pair would come twice, so only the one in order of names is taken.
    pairs = met.withColumn("a", F.explode("some")).select("low", "high", "a", F.explode("others").alias("b")).where("low < high or a < b")
    pair = F.shiftleft(F.least("a", "b").cast("long"), 32) + F.greatest("a", "b")
    shared = pairs.groupBy(pair.alias("pair")).agg(F.count("*").alias("shared_sessions"))
    a, b = F.shiftright("pair", 32).cast("int"), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
    sides = F.array(F.struct(a.alias("number"), b.alias("related")), F.struct(b.alias("number"), a.alias("related")))
    both = shared.select("shared_sessions", F.inline(sides))
    best = Window.partitionBy("number").orderBy(F.desc("shared_sessions"), "related")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)


def related_artists(log: DataFrame, n: int = 10, artist_block: int = ARTIST_BLOCK) -> DataFrame:
    """For each artist, the ``n`` artists played in the most sessions with it; ties go to the smaller name."""
    numbers = _numbered_artists(log)
    others = numbers.select(F.col("artist").alias("related_artist"), F.col("number").alias("related"))
    named = _most_shared(log, numbers, n, artist_block).join(numbers, "number").join(others, "related")
    return named.select("artist", F.col("rank").cast("int").alias("rank"), "related_artist", "shared_sessions")


RELATED_ARTISTS_SQL = """
WITH h AS (SELECT DISTINCT sessionId, artist FROM log_data WHERE page = 'NextSong' AND artist IS NOT NULL),
p AS (SELECT a.artist, b.artist AS related_artist, count(*) AS shared_sessions
      FROM h a JOIN h b ON a.sessionId = b.sessionId AND a.artist <> b.artist GROUP BY 1, 2)
SELECT artist, CAST(row_number() OVER (PARTITION BY artist ORDER BY shared_sessions DESC, related_artist) AS INTEGER) AS rank,
       related_artist, shared_sessions
FROM p QUALIFY rank <= 10
"""


def recommend_artists(log: DataFrame, n: int = 10, neighbours: int = 50) -> DataFrame:
    """For each listener, ``n`` artists they have not played, those nearest to what they play first.

    Two artists are near if they often stand in the same sessions, measured against how many sessions each has. An artist's
    score sums its nearness to all artists that the listener plays, each weighted by the logarithm of its plays. Only the
    ``neighbours`` of an artist that share most sessions with it count, so the work grows with the artists that listeners
    know. A listener gets fewer than ``n`` only if no more artists share a session with what they play.
    """
    numbers = _numbered_artists(log)
    known = plays(log).where("userId != ''").join(numbers, "artist").select(F.col("userId").cast("int").alias("user_id"), "number", "sessionId")
    sessions = known.groupBy("number").agg(F.count_distinct("sessionId").alias("sessions"))
    near = _most_shared(log, numbers, neighbours).join(sessions, "number")
    near = near.join(sessions.select(F.col("number").alias("related"), F.col("sessions").alias("others")), "related")
    near = near.select("number", "related", (F.col("shared_sessions") / F.sqrt(F.col("sessions") * F.col("others"))).alias("nearness"))
    heard = known.groupBy("user_id", "number").agg(F.log1p(F.count("*")).alias("weight"))
    scored = heard.join(near, "number").groupBy("user_id", F.col("related").alias("number")).agg(
        F.round(F.sum(F.col("weight") * F.col("nearness")), 9).alias("score"))
    unheard = scored.join(heard.select("user_id", "number"), ["user_id", "number"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "number")
    ranked = unheard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).join(numbers, "number")
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "artist", "score")


def play_totals(log: DataFrame) -> DataFrame:
    """Plays and listeners by location, level and gender, with every subtotal and the grand total.

    Plays are first counted per listener, so the eight groupings expand those counts and not the plays.
    """
    by = ["location", "level", "gender"]
    per_user = play_events(log).groupBy(*by, "userId").agg(F.count("*").alias("plays"))
    flags = [(F.grouping(c) == 1).alias(name) for c, name in zip(by, ("all_locations", "all_levels", "all_genders"))]
    totals = per_user.cube(*by).agg(*flags, F.sum("plays").alias("plays"), F.count_distinct("userId").alias("listeners"))
    return totals.select(*by, "all_locations", "all_levels", "all_genders", "plays", "listeners")


PLAY_TOTALS_SQL = """
SELECT location, level, gender, grouping(location) = 1 AS all_locations, grouping(level) = 1 AS all_levels,
       grouping(gender) = 1 AS all_genders, count(*) AS plays, count(DISTINCT userId) AS listeners
FROM (SELECT DISTINCT ON (sessionId, itemInSession) * FROM log_data WHERE page = 'NextSong')
GROUP BY CUBE (location, level, gender)
"""
