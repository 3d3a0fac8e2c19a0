"""Station feed: current stations, version history, download diffs and permit links.

The current station table is a fold over downloads: per station keep the record of the
latest download listing it (ties inside a download broken by the smallest permit, name and
coordinate texts, NULLs last), and the first and last sighting. Each part is a ``min`` or
``max`` over a struct, so the fold is associative, commutative and idempotent: merging a
download twice, or in any order, gives the same table. ``merge_station_state`` is that
merge, and the streaming upsert uses the same functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surtidor.functions import clean_station_name, parse_decimal, permit_key
from surtidor.functions import sql_text as _q
from surtidor.sinks import storage

STATION_ATTRS = ("cre_id", "name", "x", "y")


def _nulls_last(c: Column, name: str) -> list[Column]:
    return [c.isNull().alias(f"{name}_missing"), c.alias(name)]


def _pick_listing(rows: DataFrame) -> DataFrame:
    nulls_last = F.struct(*[c for a in STATION_ATTRS for c in _nulls_last(F.col(a), a)])
    picked = rows.groupBy("place_id", "fetch_id", "fetched_at").agg(F.min(nulls_last).alias("rec"))
    return picked.select("place_id", "fetch_id", "fetched_at", *[F.col(f"rec.{a}").alias(a) for a in STATION_ATTRS])


def station_listings(station_records: DataFrame) -> DataFrame:
    """One record per (place_id, download): the download's record with the smallest texts.

    Columns: place_id, fetch_id, fetched_at, cre_id, name, x, y.
    """
    recs = station_records.where(F.col("_place_id").isNotNull()).select(
        F.col("_place_id").alias("place_id"),
        "fetch_id",
        "fetched_at",
        "cre_id",
        "name",
        F.col("location.x").alias("x"),
        F.col("location.y").alias("y"),
    )
    return _pick_listing(recs)


def station_state(station_records: DataFrame) -> DataFrame:
    """Fold station records into one state row per station (see the module docstring).

    ``pick`` orders downloads latest first, then the record texts with NULLs last, so its
    minimum is the record the current table shows.
    """
    recs = station_records.where(F.col("_place_id").isNotNull()).select(
        F.col("_place_id").alias("place_id"),
        F.struct(
            (-F.unix_micros("fetched_at")).alias("newest_first"),
            (-F.col("fetch_id")).alias("highest_fetch_first"),
            *_nulls_last(F.col("cre_id"), "cre_id"),
            *_nulls_last(F.col("name"), "name"),
            *_nulls_last(F.col("location.x"), "x"),
            *_nulls_last(F.col("location.y"), "y"),
            F.col("fetch_id"),
            F.col("fetched_at"),
        ).alias("pick"),
        F.col("fetched_at"),
    )
    return recs.groupBy("place_id").agg(
        F.min("pick").alias("pick"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def merge_station_state(state: DataFrame, update: DataFrame) -> DataFrame:
    """Merge two station states; rerunning a download or merging late records is harmless."""
    return (
        state.unionByName(update)
        .groupBy("place_id")
        .agg(F.min("pick").alias("pick"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    )


def latest_download(station_records: DataFrame) -> Column:
    """Scalar (fetched_at, fetch_id) of the latest station download."""
    return station_records.agg(F.max(F.struct("fetched_at", "fetch_id")).alias("d")).scalar()


def current_stations_from_state(state: DataFrame, latest: Column) -> DataFrame:
    """Render the station state as the current station table."""
    p = F.col("pick")
    return state.select(
        "place_id",
        p["cre_id"].alias("cre_id"),
        p["name"].alias("name"),
        parse_decimal(p["x"]).alias("longitude"),
        parse_decimal(p["y"]).alias("latitude"),
        "first_seen",
        "last_seen",
        (F.struct(p["fetched_at"].alias("fetched_at"), p["fetch_id"].alias("fetch_id")) == latest).alias("is_active"),
    )


def current_stations(station_records: DataFrame) -> DataFrame:
    """One current row per station id, with first and last sighting and whether still listed."""
    return current_stations_from_state(station_state(station_records), latest_download(station_records))


def station_history(listings: DataFrame) -> DataFrame:
    """Versioned history (SCD type 2) of each station's permit, name and coordinate texts.

    A version starts at a station's first listing and wherever its attributes differ from
    its previous listing (NULL equal to NULL). The window is per station over its listings,
    so its size is bounded by the number of downloads, not by the data volume.
    """
    w = Window.partitionBy("place_id").orderBy("fetched_at", "fetch_id")
    attrs = F.struct(*STATION_ATTRS)
    marked = listings.select("place_id", "fetched_at", "fetch_id", *STATION_ATTRS, F.lag(attrs).over(w).alias("prev"))
    starts = marked.where(F.col("prev").isNull() | ~F.col("prev").eqNullSafe(attrs))
    wv = Window.partitionBy("place_id").orderBy("fetched_at", "fetch_id")
    versions = starts.select(
        "place_id",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(wv).alias("valid_to"),
        *STATION_ATTRS,
    )
    return versions.select("place_id", "valid_from", "valid_to", *STATION_ATTRS, F.col("valid_to").isNull().alias("is_current"))


def merge_station_listings(stored: DataFrame, new_records: DataFrame) -> DataFrame:
    """Add the listings of new station records to stored listings.

    Late records of an already stored download are merged into its listing by the same
    minimum, so rerunning a download or receiving it in pieces gives the same listings.
    """
    return _pick_listing(stored.unionByName(station_listings(new_records)))


def download_order(df: DataFrame) -> DataFrame:
    """Distinct downloads of a table with their predecessor by (fetched_at, fetch_id).

    The downloads table has one row per fetch, so its single ordering window is small.
    """
    d = df.select("fetch_id", "fetched_at").distinct()
    w = Window.orderBy("fetched_at", "fetch_id")
    return d.select("fetch_id", "fetched_at", F.lag("fetch_id").over(w).alias("previous_fetch_id"))


def diff_consecutive(content: DataFrame, order: DataFrame, key: str) -> DataFrame:
    """Compare per-key content between each download and its predecessor.

    ``content`` has (fetch_id, key, content); ``order`` has (fetch_id, previous_fetch_id).
    Gives (fetch_id, previous_fetch_id, key, change_type) for added, removed and changed keys.
    """
    pairs = order.where(F.col("previous_fetch_id").isNotNull()).select("fetch_id", "previous_fetch_id")
    cur = content.join(pairs, "fetch_id").select("fetch_id", "previous_fetch_id", key, F.col("content").alias("cur"))
    prev = content.withColumnRenamed("fetch_id", "previous_fetch_id").join(pairs, "previous_fetch_id").select(
        "fetch_id", "previous_fetch_id", key, F.col("content").alias("prev")
    )
    both = cur.join(prev, ["fetch_id", "previous_fetch_id", key], "full_outer")
    change = (
        F.when(F.col("prev").isNull(), F.lit("added"))
        .when(F.col("cur").isNull(), F.lit("removed"))
        .when(F.col("cur") != F.col("prev"), F.lit("changed"))
    )
    return both.select("fetch_id", "previous_fetch_id", key, change.alias("change_type")).where(F.col("change_type").isNotNull())


def snapshot_diff_stations(station_records: DataFrame) -> DataFrame:
    """Stations added, removed or changed between consecutive station downloads."""
    recs = station_records.where(F.col("_place_id").isNotNull())
    content = recs.groupBy("fetch_id", F.col("_place_id").alias("place_id")).agg(
        F.array_sort(F.collect_set(F.struct("cre_id", "name", F.col("location.x").alias("x"), F.col("location.y").alias("y")))).alias("content")
    )
    return diff_consecutive(content, download_order(station_records), "place_id")


def station_churn_by_download(station_records: DataFrame) -> DataFrame:
    """Per station download with a predecessor: stations listed, added, removed and changed."""
    order = download_order(station_records).where(F.col("previous_fetch_id").isNotNull()).select("fetch_id")
    listed = station_records.where(F.col("_place_id").isNotNull()).groupBy("fetch_id").agg(
        F.count_distinct("_place_id").alias("listed")
    )
    diff = snapshot_diff_stations(station_records).groupBy("fetch_id").agg(
        *[F.count_if(F.col("change_type") == t).alias(t) for t in ("added", "removed", "changed")]
    )
    out = order.join(listed, "fetch_id", "left").join(diff, "fetch_id", "left")
    return out.select(
        "fetch_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("listed", "added", "removed", "changed")],
    )


def normalize_station_names(current: DataFrame) -> DataFrame:
    """Clean display name of each current station."""
    return current.select("place_id", "name", clean_station_name(F.col("name")).alias("name_clean"))


def duplicate_permits(current: DataFrame) -> DataFrame:
    """Permits claimed by two or more current stations, with the sorted station ids."""
    keyed = current.where(F.col("cre_id").isNotNull()).select(permit_key(F.col("cre_id")).alias("permit"), "place_id")
    grouped = keyed.groupBy("permit").agg(F.array_sort(F.collect_set("place_id")).alias("place_ids"))
    return grouped.select("permit", F.size("place_ids").cast("long").alias("n_stations"), "place_ids").where(F.col("n_stations") >= 2)


def station_components_by_permit(station_records: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Connected groups of station ids linked by sharing a permit in any record.

    Minimum-label propagation over the bipartite station-permit graph: permits take the
    smallest label of their stations, stations the smallest label of their permits, until
    nothing changes. A label is itself a station, so each round also takes over the label of
    the label; that halves the way left, and long chains need few rounds. The edges are
    computed once, and lineage is cut with reliable checkpoints every few rounds.
    """
    recs = station_records.where(F.col("_place_id").isNotNull()).select(
        F.col("_place_id").alias("place_id"), permit_key(F.col("cre_id")).alias("permit")
    )
    nodes = recs.select("place_id").distinct()
    edges = storage.materialize(recs.where(F.col("permit").isNotNull()).distinct())
    labels = nodes.select("place_id", F.col("place_id").alias("label"))
    rnd = 0
    previous = None
    while True:
        rnd += 1
        permit_label = edges.join(labels, "place_id").groupBy("permit").agg(F.min("label").alias("plabel"))
        via_permit = edges.join(permit_label, "permit").groupBy("place_id").agg(F.min("plabel").alias("cand"))
        new_labels = labels.join(via_permit, "place_id", "left").select(
            "place_id", F.least(F.col("label"), F.coalesce(F.col("cand"), F.col("label"))).alias("near"), F.col("label").alias("old")
        )
        shortcuts = labels.select(F.col("place_id").alias("near"), F.col("label").alias("far"))
        new_labels = new_labels.join(shortcuts, "near").select("place_id", F.least("near", "far").alias("label"), "old")
        if rnd % checkpoint_every == 0:
            new_labels = new_labels.checkpoint()
        else:
            new_labels = new_labels.cache()
        changed = new_labels.where(F.col("label") != F.col("old")).limit(1).count()
        if previous is not None:
            previous.unpersist()
        previous = new_labels
        labels = new_labels.select("place_id", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("place_id", F.col("label").alias("component_id"), "component_size")


# --- reference SQL (DuckDB) for tests ------------------------------------------------------

_LISTINGS_SQL = f"""
SELECT _place_id AS place_id, fetch_id, fetched_at, cre_id, name, location.x AS x, location.y AS y
FROM station_records WHERE _place_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY _place_id, fetch_id ORDER BY {_q.STATION_PICK_ORDER}) = 1
"""

CURRENT_STATIONS_SQL = _q.naive_utc(_q.CURRENT_STATIONS, ["first_seen", "last_seen"])

_STATION_HISTORY_SCD2_SQL_TZ = f"""
WITH l AS (
  SELECT *, lag(struct_pack(cre_id, name, x, y)) OVER (PARTITION BY place_id ORDER BY fetched_at, fetch_id) AS prev
  FROM ({_LISTINGS_SQL})
), s AS (
  SELECT * FROM l WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(cre_id, name, x, y)
)
SELECT place_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY place_id ORDER BY fetched_at, fetch_id) AS valid_to,
       cre_id, name, x, y,
       lead(fetched_at) OVER (PARTITION BY place_id ORDER BY fetched_at, fetch_id) IS NULL AS is_current
FROM s
"""

STATION_HISTORY_SCD2_SQL = _q.naive_utc(_STATION_HISTORY_SCD2_SQL_TZ, ['valid_from', 'valid_to'])

_DOWNLOADS_SQL = """
SELECT fetch_id, lag(fetch_id) OVER (ORDER BY fetched_at, fetch_id) AS previous_fetch_id
FROM (SELECT DISTINCT fetch_id, fetched_at FROM station_records)
"""

SNAPSHOT_DIFF_STATIONS_SQL = f"""
WITH c AS (
  SELECT fetch_id, _place_id AS place_id, list_sort(list_distinct(list(struct_pack(cre_id, name, x := location.x, y := location.y)))) AS content
  FROM station_records WHERE _place_id IS NOT NULL GROUP BY ALL
), d AS (SELECT * FROM ({_DOWNLOADS_SQL}) WHERE previous_fetch_id IS NOT NULL),
cur AS (SELECT d.fetch_id, d.previous_fetch_id, c.place_id, c.content FROM d JOIN c USING (fetch_id)),
prv AS (SELECT d.fetch_id, d.previous_fetch_id, c.place_id, c.content FROM d JOIN c ON c.fetch_id = d.previous_fetch_id)
SELECT coalesce(cur.fetch_id, prv.fetch_id) AS fetch_id, coalesce(cur.previous_fetch_id, prv.previous_fetch_id) AS previous_fetch_id,
       coalesce(cur.place_id, prv.place_id) AS place_id,
       CASE WHEN prv.place_id IS NULL THEN 'added' WHEN cur.place_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type
FROM cur FULL OUTER JOIN prv ON cur.fetch_id = prv.fetch_id AND cur.place_id = prv.place_id
WHERE cur.place_id IS NULL OR prv.place_id IS NULL OR cur.content <> prv.content
"""

STATION_CHURN_BY_DOWNLOAD_SQL = f"""
WITH d AS (SELECT fetch_id FROM ({_DOWNLOADS_SQL}) WHERE previous_fetch_id IS NOT NULL),
listed AS (SELECT fetch_id, count(DISTINCT _place_id) AS listed FROM station_records WHERE _place_id IS NOT NULL GROUP BY fetch_id),
x AS (SELECT fetch_id, count(*) FILTER (WHERE change_type = 'added') AS added,
             count(*) FILTER (WHERE change_type = 'removed') AS removed,
             count(*) FILTER (WHERE change_type = 'changed') AS changed
      FROM ({SNAPSHOT_DIFF_STATIONS_SQL}) GROUP BY fetch_id)
SELECT d.fetch_id, coalesce(listed, 0) AS listed, coalesce(added, 0) AS added, coalesce(removed, 0) AS removed,
       coalesce(changed, 0) AS changed
FROM d LEFT JOIN listed USING (fetch_id) LEFT JOIN x USING (fetch_id)
"""

NORMALIZE_STATION_NAMES_SQL = f"""
SELECT place_id, name, nullif(upper({_q.collapse("regexp_replace(name, '&amp;', '&', 'gi')")}), '') AS name_clean
FROM ({_q.CURRENT_STATIONS})
"""

DUPLICATE_PERMITS_SQL = f"""
SELECT {_q.permit('cre_id')} AS permit, count(DISTINCT place_id) AS n_stations, list_sort(list(DISTINCT place_id)) AS place_ids
FROM ({_q.CURRENT_STATIONS}) WHERE cre_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT place_id) >= 2
"""

STATION_COMPONENTS_BY_PERMIT_SQL = f"""
WITH RECURSIVE edges AS (
  SELECT DISTINCT _place_id AS a, {_q.permit('cre_id')} AS p FROM station_records WHERE _place_id IS NOT NULL AND cre_id IS NOT NULL
), links AS (
  SELECT DISTINCT e1.a AS a, e2.a AS b FROM edges e1 JOIN edges e2 ON e1.p = e2.p
), nodes AS (
  SELECT DISTINCT _place_id AS a FROM station_records WHERE _place_id IS NOT NULL
), reach(a, b) AS (
  SELECT a, a FROM nodes
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
)
SELECT a AS place_id, min(b) AS component_id, count(DISTINCT b) AS component_size FROM reach GROUP BY a
"""
