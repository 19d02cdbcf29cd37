"""PoI polygons: read, keep the latest version, parse, validate, quarantine.

The raw table holds daily batches of rough PoI polygons. A PoI may arrive
several times (exact copies, and re-sent versions with a later
``received_at``); only its latest version is used. The WKT of that version
is parsed and validated in the JVM; versions that fail go to a quarantine
with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrafoot.functions import measures as M
from terrafoot.functions import wkt
from terrafoot.functions.polygon_text import checked_polygon

POI_SCHEMA = T.StructType([
    T.StructField("poi_id", T.LongType()),
    T.StructField("geometry", T.StringType()),
    T.StructField("updated_polygon", T.StringType()),
    T.StructField("ngram", T.StringType()),
    T.StructField("city_id", T.IntegerType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
])

POI_COLUMNS = [f.name for f in POI_SCHEMA.fields]


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The raw PoI rows with an explicit schema (no inference)."""
    return spark.read.schema(POI_SCHEMA).parquet(path)


def latest_versions(raw: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per poi_id: its version of greatest ``received_at``.

    Rows equal in (poi_id, received_at) are copies, so any of them will do.
    ``max_by`` aggregates partially before the shuffle, so a poi_id that was
    sent very often costs one row per map task, not one row per copy.
    """
    aggs = [F.max_by(F.struct(*[F.col(c) for c in POI_COLUMNS]), F.col("received_at")).alias("v")]
    if with_versions:
        aggs.append(F.size(F.collect_set("received_at")).alias("n_versions"))
    out = raw.groupBy("poi_id").agg(*aggs).select("v.*", *(["n_versions"] if with_versions else []))
    return out


def with_geometry(df: DataFrame, source: str = "geometry", prefix: str = "") -> DataFrame:
    """Add ``{prefix}parts`` (as stored), ``{prefix}reason`` (NULL when valid).

    Each text is parsed once, whatever is asked of its shape later.
    """
    staged = df.withColumn(f"_{prefix}checked", checked_polygon(F.col(source)))
    return staged.withColumns({f"{prefix}{c}": F.col(f"_{prefix}checked.{c}") for c in ("parts", "reason")}).drop(f"_{prefix}checked")


def has_text(c: Column) -> Column:
    """Neither NULL nor only blanks."""
    return c.isNotNull() & (wkt.trimmed(c) != "")


def shape_columns(parts: Column) -> list[Column]:
    """n_parts, n_rings, n_vertices and area of a valid ``GEOM``."""
    return [
        F.size(parts).alias("n_parts"),
        F.size(F.flatten(parts)).alias("n_rings"),
        M.n_vertices(parts).alias("n_vertices"),
        M.geom_area(parts).alias("area"),
    ]


def checked_latest(raw: DataFrame) -> DataFrame:
    """Latest version of every poi_id with its parse result and reason."""
    return with_geometry(latest_versions(raw))


def usable(checked: DataFrame, *more: Column) -> DataFrame:
    """Rows of ``with_geometry`` whose polygon is valid, with parsed and oriented shapes.

    Columns: the stored columns, ``parts`` (as stored), ``geom`` (shells
    counter-clockwise, holes clockwise), n_parts, n_rings, n_vertices, area,
    has_update.
    """
    return checked.where(F.col("reason").isNull()).select(
        *POI_COLUMNS,
        "parts",
        M.oriented(F.col("parts")).alias("geom"),
        *shape_columns(F.col("parts")),
        has_text(F.col("updated_polygon")).alias("has_update"),
        *more,
    )


def valid_pois(raw: DataFrame) -> DataFrame:
    """Latest versions whose geometry is valid (see ``usable``)."""
    return usable(checked_latest(raw))


def quarantine(raw: DataFrame) -> DataFrame:
    """Latest versions that fail validation: poi_id, reason, received_at."""
    return checked_latest(raw).where(F.col("reason").isNotNull()).select("poi_id", "reason", "received_at")


READ_POI_COLUMNS = [
    "poi_id", "ngram", "city_id", "batch_date", "received_at",
    "n_parts", "n_rings", "n_vertices", "area", "has_update",
]


def write_poi_tables(raw: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the validated PoI table and the quarantine below ``out_dir``.

    The parse runs once: the checked latest versions are materialised, then
    split into the two outputs. Returns (valid_path, quarantine_path).
    """
    valid_path, quarantine_path = f"{out_dir}/pois", f"{out_dir}/quarantine"
    checked = checked_latest(raw)
    checked_path = f"{out_dir}/_checked"
    checked.write.mode("overwrite").parquet(checked_path)
    spark = raw.sparkSession
    back = spark.read.parquet(checked_path)
    usable(back).write.mode("overwrite").parquet(valid_path)
    back.where(F.col("reason").isNotNull()).select("poi_id", "reason", "received_at").write.mode("overwrite").parquet(quarantine_path)
    return valid_path, quarantine_path


def plain_numbers(text: Column) -> Column:
    """The text with every coordinate written np.float64(NUMBER) as NUMBER."""
    return F.regexp_replace(text, rf"np\.float64\(\s*+({wkt.NUMBER})\s*+\)", "$1")


def with_updated(df: DataFrame) -> DataFrame:
    """Add ``uparts`` and ``ureason`` of the hand-corrected polygon, whose
    coordinates may be written either way."""
    return with_geometry(df.withColumn("updated_polygon", plain_numbers(F.col("updated_polygon"))), "updated_polygon", "u")


def updated_polygons(raw: DataFrame) -> DataFrame:
    """Hand-corrected polygons of the latest versions that carry one.

    Columns: poi_id, valid, n_parts, n_vertices, area (NULL when not valid),
    geometry_valid, and ``uparts``/``ugeom`` for valid ones.
    """
    latest = latest_versions(raw).where(has_text(F.col("updated_polygon")))
    checked = with_geometry(with_updated(latest), "geometry", "g")
    ok = F.col("ureason").isNull()
    return checked.select(
        "poi_id",
        ok.alias("valid"),
        F.when(ok, F.size("uparts")).alias("n_parts"),
        F.when(ok, M.n_vertices(F.col("uparts"))).alias("n_vertices"),
        F.when(ok, M.geom_area(F.col("uparts"))).alias("area"),
        F.col("greason").isNull().alias("geometry_valid"),
        F.when(ok, F.col("uparts")).alias("uparts"),
        F.when(ok, M.oriented(F.col("uparts"))).alias("ugeom"),
        F.when(F.col("greason").isNull(), M.oriented(F.col("gparts"))).alias("ggeom"),
    )


def repaired(raw: DataFrame) -> DataFrame:
    """Quarantined PoIs after the repairs that need no guess: coordinates written
    np.float64(NUMBER) become numbers, and open rings are closed.

    Columns: the stored columns, reason (before), remaining_reason (NULL when
    the polygon is valid now), and its ``parts``.
    """
    failed = checked_latest(raw).where(F.col("reason").isNotNull()).drop("parts")
    text, parts = wkt.parse_columns(plain_numbers(F.col("geometry")))
    read = failed.withColumns({"_text": text, "_parts": parts})
    closed = F.transform("_parts", lambda p: F.transform(p, lambda r: F.when(wkt.ring_closed(r), r).otherwise(F.concat(r, F.array(r[0])))))
    read = read.withColumn("parts", closed)
    reason = wkt.reason_of(F.col("geometry"), F.col("_text"), F.col("parts"))
    return read.withColumn("remaining_reason", reason).drop("_text", "_parts")


# Labels keep their blanks, tabs and line breaks: nothing is trimmed either way.
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "multiLine": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_input_csv(pois: DataFrame, path: str) -> None:
    """Write poi_id, input_polygon (WKT), ngram as a CSV folder with header."""
    pois.select("poi_id", wkt.to_wkt(F.col("parts")).alias("input_polygon"), "ngram").write.options(**CSV_OPTIONS).csv(path)


def export_input_csv(pois: DataFrame, path: str) -> DataFrame:
    """Write the PoIs with ``write_input_csv`` and read them back."""
    write_input_csv(pois, path)
    schema = T.StructType([
        T.StructField("poi_id", T.LongType()),
        T.StructField("input_polygon", T.StringType()),
        T.StructField("ngram", T.StringType()),
    ])
    return pois.sparkSession.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def read_input_csv(
    spark: SparkSession, path: str, polygon: str = "geometry", updated: str = "Updated Polygon", label: str = "ngram", city: int | None = None
) -> DataFrame:
    """PoI rows of a CSV file with a header, in the form of the raw table.

    ``polygon``, ``updated`` and ``label`` name its columns; poi_id and city_id
    go by these names. Columns may stand in any order, others are ignored, every
    character is kept, and an empty field is NULL. ``with_geometry`` tells which
    polygons are usable.
    """
    names = spark.read.options(**CSV_OPTIONS).csv(path).columns
    rows = spark.read.schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).options(**CSV_OPTIONS).csv(path)
    source = {"poi_id": "poi_id", "geometry": polygon, "updated_polygon": updated, "ngram": label, "city_id": "city_id"}
    columns = [
        (F.nullif(F.col(f"`{source[f.name]}`"), F.lit("")) if source.get(f.name) in names else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in POI_SCHEMA.fields
    ]
    return filter_city(rows.select(*columns), city)


def filter_city(pois: DataFrame, city: int | None) -> DataFrame:
    """PoIs of one city; ``None`` keeps every city, NULL city_id included."""
    return pois if city is None else pois.where(F.col("city_id") == F.lit(city))
