"""Track ids that are versions of one song: remixes, live takes and guest editions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.functions.columns import utrim
from chartlens.session import written
from chartlens.sources.tables import chart_entries


def first_text(column: str) -> Column:
    """Aggregate: the first text in row order that isn't null, blank or ``nan``."""
    filled = ~utrim(column).isin("", "nan")
    return F.min_by(column, F.when(filled, F.col("row_id")))


def normal_name(text: Column) -> Column:
    """Lower case, trimmed, with single spaces; null if nothing is left."""
    name = F.regexp_replace(F.lower(utrim(text)), r"(?U)\s+", " ")
    return F.when(name != "", name)


def base_title(title: Column) -> Column:
    """The title without guests, ``(feat. ...)``, and without what follows the first `` - ``."""
    return normal_name(F.substring_index(F.regexp_replace(title, r"(?i)\(feat\.[^)]*\)", ""), " - ", 1))


def lead_artist(credit: Column) -> Column:
    """The first artist of a comma-joined credit."""
    return normal_name(F.get(F.filter(F.split(credit, ","), lambda artist: utrim(artist) != ""), F.lit(0)))


def song_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(track_id, song_id, versions): tracks with one base title and lead artist are versions of one song.

    ``song_id`` is the song's smallest track_id. A track without a title or an artist is a song by itself.
    """
    named = chart_entries(spark, tables_dir).groupBy("track_id").agg(first_text("name").alias("name"), first_text("artists").alias("artists"))
    tracks = written(named.select("track_id", base_title(F.col("name")).alias("title"), lead_artist(F.col("artists")).alias("artist")), "track-titles")
    songs = tracks.na.drop().groupBy("title", "artist").agg(F.min("track_id").alias("song_id"), F.count(F.lit(1)).alias("versions"))
    return tracks.join(songs, ["title", "artist"], "left").select(
        "track_id", F.coalesce("song_id", "track_id").alias("song_id"), F.coalesce("versions", F.lit(1).cast("long")).alias("versions"))
