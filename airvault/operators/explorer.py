"""Explorer reads: serve viewer requests over the archive.

A request names a station and an inclusive date range; a missing range
means the station's seventh-last (or first) to last stored date. Requests
are expanded into their stored station-days first, and rows are fetched
with an equi-join on (station, date), so no range join is needed and a busy
station spreads over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airvault.functions import epoch_millis, format_cell, iso_date_text, utc_text
from airvault.operators.ranking import bucketed_rank
from airvault.schema import DEFAULT_VARIABLE, MEASURES, PAGE_SIZE, PARTITION_KEYS, RECENT_DAYS, c
from airvault.storage import written

REQUEST_FIELDS = ["request_id", "station", "start_date", "end_date", "variable", "page", "search"]
ROW_COLUMNS = ["station", "date", "sensor"] + MEASURES
#: Parts that a station-day's samples are dealt out to.
DAY_PARTS = 8


def stored_dates(readings: DataFrame) -> DataFrame:
    """Distinct (station, date) of the archive's rows."""
    return readings.select(*PARTITION_KEYS).distinct()


def recent_days_window(stored: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Each station's latest stored dates, recency 1 for the latest."""
    w = Window.partitionBy("station").orderBy(F.col("date").desc())
    return (
        stored.withColumn("recency", F.row_number().over(w))
        .filter(F.col("recency") <= days)
        .select("station", "date", F.col("recency").cast("int").alias("recency"))
    )


def station_dates(stored: DataFrame) -> DataFrame:
    """Each station's stored dates as one ascending array.

    The array is bounded by the calendar (one entry per stored day), and the
    distinct dates combine map-side before the shuffle.
    """
    return stored.groupBy("station").agg(F.array_sort(F.collect_set("date")).alias("dates"))


def resolve_requests(requests: DataFrame, stored: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Requests of known stations with their effective inclusive range.

    Station ids match exactly. A missing start is the seventh-last stored
    date (or the first, with fewer), a missing end the last one. A request
    whose start falls after its end keeps its row here and selects no date.
    """
    dates = station_dates(stored)
    n = F.size("dates")
    return requests.select(*REQUEST_FIELDS).join(dates, on="station", how="inner").select(
        "request_id", "station", "variable", "page", "search",
        F.coalesce(F.col("start_date"), F.element_at("dates", F.greatest(n - (days - 1), F.lit(1)))).alias("start"),
        F.coalesce(F.col("end_date"), F.element_at("dates", -1)).alias("end"),
        "dates",
    )


def request_dates(resolved: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per request and per stored date inside its range."""
    inside = F.filter("dates", lambda d: (d >= F.col("start")) & (d <= F.col("end")))
    return resolved.select(
        "request_id", "station", "variable", "page", "search", "start", "end",
        F.explode(inside).alias("date"),
    )


def date_range_filter(dates: DataFrame) -> DataFrame:
    return dates.select("request_id", "date")


def shared_dates(dates: DataFrame, *keys: str) -> DataFrame:
    """Request dates with ``shared``, the first request of the same station and ``keys``; the rows that many requests show can be read once under its id."""
    return dates.withColumn("shared", F.min("request_id").over(Window.partitionBy("station", *keys)))


def dates_once(shown: DataFrame, *keys: str) -> DataFrame:
    """Each date of ``shared_dates`` once, as a request date of the shared request."""
    others = [F.lit(None).cast(shown.schema[name].dataType).alias(name) for name in ("variable", "page", "search") if name not in keys]
    return shown.select(F.col("shared").alias("request_id"), *PARTITION_KEYS, *keys, *others).distinct()


def request_rows(dates: DataFrame, readings: DataFrame, searchable: bool = False) -> DataFrame:
    """Archive rows of each request's station-days, with display times; ``searchable`` adds their lower-case text."""
    return for_each_request(asked_rows(dates, readings, "variable", "page", "search", searchable=searchable))


def for_each_request(rows: DataFrame) -> DataFrame:
    """Rows of ``asked_rows``, or what was made of them, given to each request that asks for them."""
    return rows.withColumn("request_id", F.explode("request_id"))


def asked_rows(dates: DataFrame, readings: DataFrame, *asked: str, searchable: bool = False) -> DataFrame:
    """Archive rows of the requested station-days, once for all requests with the same ``asked`` columns.

    ``request_id`` holds the ids of these requests. What is made of a row for one
    of them holds for all, so it is made before ``for_each_request``.

    All that depends on a row alone is made before the join. Each day's
    samples are dealt out to several parts, since a day that many requests
    show would keep one task busy.

    The request-days are written first, because the planner's estimate of an
    exploded table ignores its fan-out; knowing their size, it broadcasts them
    or shuffles both sides.
    """
    alike = dates.groupBy(*PARTITION_KEYS, *asked).agg(F.collect_list("request_id").alias("request_id"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(DAY_PARTS - 1))).alias("_part")
    wanted = written(alike.select("*", parts), "request-days")
    if searchable:
        # Texts are long to make, and few days are searched.
        readings = readings.join(wanted.select(*PARTITION_KEYS).distinct(), on=PARTITION_KEYS, how="left_semi")
    keys = [*PARTITION_KEYS, "_part"]
    dealt = readings.withColumn("_part", F.pmod(F.xxhash64("time_stamp", "sensor"), F.lit(DAY_PARTS)).cast("int")).repartition(*keys)
    rows = dealt.select(
        *ROW_COLUMNS, "_part",
        epoch_millis(F.col("time_stamp")).alias("ts_ms"),
        utc_text(F.col("time_stamp")).alias("time_text"),
    )
    if searchable:
        rows = rows.withColumn("text", F.lower(row_text(rows)))
    return rows.join(wanted, on=keys, how="inner").select(
        "request_id", *ROW_COLUMNS, "ts_ms", "time_text", *(["text"] if searchable else []), *asked,
    )


def explorer_request_rows(rows: DataFrame) -> DataFrame:
    return rows.select("request_id", *ROW_COLUMNS, "ts_ms", "time_text")


def load_summary(dates: DataFrame, readings: DataFrame) -> DataFrame:
    """Per request: stored days selected, rows loaded and the effective range.

    Rows are counted per station-day before the join, so the summary never
    touches individual readings twice.
    """
    per_day = readings.groupBy(*PARTITION_KEYS).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        dates.join(per_day, on=PARTITION_KEYS, how="left")
        .groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
            F.min("start").alias("start_date"),
            F.min("end").alias("end_date"),
        )
    )


def chosen_measure(variable: "F.Column") -> "F.Column":
    """The value of the measure a variable names exactly; null for any other name."""
    expr = None
    for m in MEASURES:
        expr = (F.when(variable == m, c(m)) if expr is None else expr.when(variable == m, c(m)))
    return expr


def variable_series(rows: DataFrame, *others: str) -> DataFrame:
    """(x, y) points of each request's variable, and ``others`` of the columns; a null y is kept as a gap."""
    variable = F.coalesce(F.col("variable"), F.lit(DEFAULT_VARIABLE))
    return rows.select(
        "request_id", variable.alias("variable"), F.col("ts_ms").alias("x"),
        chosen_measure(variable).alias("y"), *others,
    ).filter(F.col("x").isNotNull())


def page_rows(rows: DataFrame, page_size: int = PAGE_SIZE, shown: DataFrame | None = None) -> DataFrame:
    """The requested page of each request's rows, in display order.

    Rows are ordered by time, then date, sensor and the measures, nulls
    first. With ``shown``, from ``shared_dates``, ``rows`` are those of the shared
    requests; without, every request has its own.

    Rows are first only counted per date and UTC day; each day's offset is the
    count of the request's earlier days. Only the days that overlap a requested
    page are then ranked. Samples can be stored under the day before or after,
    so requests whose range begins or ends there see a part of the UTC day: each
    such part is ranked once, for all who ask for it.
    """
    order = [F.col("ts_ms").asc(), F.col("date").asc(), F.col("sensor").asc_nulls_first()] + [
        c(m).asc_nulls_first() for m in MEASURES
    ]
    if shown is None:
        shown = rows.select("request_id", F.col("request_id").alias("shared"), "date", "page").distinct()
    keyed = rows.select(F.col("request_id").alias("shared"), *ROW_COLUMNS, "ts_ms", "time_text", F.floor(F.col("ts_ms") / F.lit(86_400_000)).alias("_bucket"))
    sizes = keyed.groupBy("shared", "date", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    part = ["shared", "_bucket", "_first", "_last"]
    lo = F.coalesce(F.col("page"), F.lit(0)).cast("long") * page_size
    days = shown.select("request_id", "shared", "date", lo.alias("_lo")).join(sizes, on=["shared", "date"]).groupBy("request_id", "shared", "_lo", "_bucket").agg(
        F.min("date").alias("_first"), F.max("date").alias("_last"), F.sum("_n").alias("_n"))
    before = Window.partitionBy("request_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    overlapping = written(days.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).filter(
        (F.col("_offset") < F.col("_lo") + page_size) & (F.col("_offset") + F.col("_n") > F.col("_lo"))
    ).select("request_id", *part, "_lo", "_offset"), "page-days")
    picked = keyed.join(overlapping.select(*part).distinct(), on=["shared", "_bucket"]).filter(F.col("date").between(F.col("_first"), F.col("_last")))
    local = F.row_number().over(Window.partitionBy(*part).orderBy(*order))
    ranked = picked.withColumn("_local", local).withColumn("_block", F.floor((F.col("_local") - 1) / page_size))
    # A page lies in one or two blocks of as many rows.
    begin = F.greatest(F.col("_lo") - F.col("_offset"), F.lit(0))
    blocks = F.sequence(F.floor(begin / page_size), F.floor((F.col("_lo") - F.col("_offset") + page_size - 1) / page_size))
    return ranked.join(overlapping.withColumn("_block", F.explode(blocks)), on=[*part, "_block"]).withColumn(
        "row_no", (F.col("_offset") + F.col("_local")).cast("long")
    ).filter(
        (F.col("row_no") > F.col("_lo")) & (F.col("row_no") <= F.col("_lo") + page_size)
    ).select("request_id", "row_no", *ROW_COLUMNS, "time_text")


def row_text(rows: DataFrame) -> "F.Column":
    """The text a row shows: keys, measures as printed and the time, space-joined."""
    parts = [F.col("station"), iso_date_text(F.col("date")), F.col("sensor").cast("string")]
    parts += [format_cell(c(m)) for m in MEASURES]
    parts.append(F.col("time_text"))
    return F.concat_ws(" ", *parts)


def search_words(search: "F.Column") -> "F.Column":
    """Lower-cased words of a search text; empty parts dropped."""
    return F.transform(F.filter(F.split(search, r"\s+"), lambda w: w != ""), lambda w: F.lower(w))


def row_search(rows: DataFrame) -> DataFrame:
    """Rows whose text holds every search word, case-insensitively.

    ``rows`` are searchable ones of ``request_rows`` or ``asked_rows``, which have their text.
    """
    words = search_words(F.col("search"))
    return (
        rows.filter(F.col("search").isNotNull())
        .filter(F.forall(words, lambda w: F.col("text").contains(w)))
        .select("request_id", *ROW_COLUMNS, "ts_ms", "time_text")
    )


def explorer_rows(readings: DataFrame) -> DataFrame:
    """Rows for display: every column kept, epoch milliseconds and text time last."""
    return readings.select(
        *ROW_COLUMNS,
        epoch_millis(F.col("time_stamp")).alias("_ts_ms"),
        utc_text(F.col("time_stamp")).alias("time_stamp"),
    )


def time_order(readings: DataFrame) -> DataFrame:
    """Each row with its rank in time inside its station; equal times share a rank."""
    day = F.floor(F.unix_seconds(F.col("time_stamp")) / F.lit(86400))
    return bucketed_rank(readings, ["station"], day, [F.col("time_stamp").asc()], "rank", ties_share=True)


# Each station's seven latest stored dates, in SQL over the readings table.
RECENT_DAYS_WINDOW_SQL = """
WITH stored AS (SELECT DISTINCT station, date FROM air_readings),
ranked AS (SELECT station, date, row_number() OVER (PARTITION BY station ORDER BY date DESC) AS recency FROM stored)
SELECT station, date, CAST(recency AS INTEGER) AS recency FROM ranked WHERE recency <= 7
"""

# Every row with its time rank inside its station, in SQL over the readings table.
TIME_ORDER_SQL = """
SELECT *, rank() OVER (PARTITION BY station ORDER BY time_stamp) AS rank FROM air_readings
"""

# Each request's stored dates inside its resolved inclusive range, in SQL over
# the readings and request tables.
DATE_RANGE_FILTER_SQL = """
WITH stored AS (SELECT DISTINCT station, date FROM air_readings),
ranked AS (SELECT station, date, row_number() OVER (PARTITION BY station ORDER BY date DESC) AS recency FROM stored),
bounds AS (
  SELECT station, min(date) FILTER (WHERE recency <= 7) AS default_start, max(date) AS last_date
  FROM ranked GROUP BY station
), resolved AS (
  SELECT r.request_id, r.station, coalesce(r.start_date, b.default_start) AS lo, coalesce(r.end_date, b.last_date) AS hi
  FROM view_requests r JOIN bounds b ON r.station = b.station
)
SELECT q.request_id, d.date FROM resolved q JOIN stored d ON q.station = d.station AND d.date >= q.lo AND d.date <= q.hi
"""

# Readings of the station-days any request selects, each row once, in SQL over
# the readings and request tables.
STATION_DAYS_SCAN_SQL = f"""
WITH chosen AS ({DATE_RANGE_FILTER_SQL}),
pairs AS (SELECT DISTINCT r.station, c.date FROM chosen c JOIN view_requests r ON c.request_id = r.request_id)
SELECT a.* FROM air_readings a SEMI JOIN pairs p ON a.station = p.station AND a.date = p.date
"""

# Each request's readings with display times, in SQL over the readings and request tables.
EXPLORER_REQUEST_ROWS_SQL = f"""
WITH chosen AS ({DATE_RANGE_FILTER_SQL})
SELECT c.request_id, a.* EXCLUDE (time_stamp),
       epoch_ms(a.time_stamp) AS ts_ms, strftime(a.time_stamp, '%Y-%m-%d %H:%M:%S') AS time_text
FROM chosen c JOIN view_requests r ON c.request_id = r.request_id
JOIN air_readings a ON a.station = r.station AND a.date = c.date
"""

# Dates, rows and effective range of each request that selects a date, in SQL
# over the readings and request tables.
LOAD_SUMMARY_SQL = f"""
WITH stored AS (SELECT DISTINCT station, date FROM air_readings),
ranked AS (SELECT station, date, row_number() OVER (PARTITION BY station ORDER BY date DESC) AS recency FROM stored),
bounds AS (
  SELECT station, min(date) FILTER (WHERE recency <= 7) AS default_start, max(date) AS last_date
  FROM ranked GROUP BY station
), resolved AS (
  SELECT r.request_id, coalesce(r.start_date, b.default_start) AS start_date, coalesce(r.end_date, b.last_date) AS end_date
  FROM view_requests r JOIN bounds b ON r.station = b.station
), files AS (
  SELECT request_id, count(*) AS files FROM ({DATE_RANGE_FILTER_SQL}) GROUP BY request_id
), row_counts AS (
  SELECT request_id, count(*) AS rows FROM ({EXPLORER_REQUEST_ROWS_SQL}) GROUP BY request_id
)
SELECT f.request_id, f.files, coalesce(n.rows, 0) AS rows, q.start_date, q.end_date
FROM files f JOIN resolved q ON f.request_id = q.request_id LEFT JOIN row_counts n ON f.request_id = n.request_id
"""

# The requested 50-row page of each request's rows, in SQL over the readings and request tables.
PAGE_ROWS_SQL = f"""
WITH rows AS ({EXPLORER_REQUEST_ROWS_SQL}),
numbered AS (
  SELECT rows.*, row_number() OVER (
           PARTITION BY rows.request_id
           ORDER BY ts_ms, date, sensor, {", ".join(f'"{m}" NULLS FIRST' for m in MEASURES)}) AS row_no,
         coalesce(r.page, 0) AS pg
  FROM rows JOIN view_requests r ON rows.request_id = r.request_id
)
SELECT * EXCLUDE (ts_ms, pg) FROM numbered WHERE row_no > 50 * pg AND row_no <= 50 * pg + 50
"""

# Each request's rows as (time, value) points of its variable, in SQL over the
# readings and request tables.
VARIABLE_SERIES_SQL = f"""
WITH rows AS ({EXPLORER_REQUEST_ROWS_SQL}),
chosen AS (
  SELECT rows.*, coalesce(r.variable, '{DEFAULT_VARIABLE}') AS var
  FROM rows JOIN view_requests r ON rows.request_id = r.request_id
)
SELECT request_id, var AS variable, ts_ms AS x,
       CASE var {" ".join(f"WHEN '{m}' THEN \"{m}\"" for m in MEASURES)} END AS y
FROM chosen WHERE ts_ms IS NOT NULL
"""
