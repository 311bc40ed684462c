"""Landed files that their site no longer lists.

A sync run fetches what the listing names and never deletes, so a file that
the site has withdrawn stays in the landing area, and every load still reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.landing import land_series_files, select_data_files
from strata.sources.tables import read_source


def file_status(landed: DataFrame, listed: DataFrame) -> DataFrame:
    """Whether the newest listing still names each landed file, and how many listings have not.

    ``landed`` has name and size, ``listed`` has name, page_id and fetched_at of every link. Files belong to
    the source that their name starts with (``kq`` of ``kq.data.1.AllData``), whichever mirror listed them.
    Listings without any file of a source are failed fetches and don't count.

    - status: 'listed', 'withdrawn', or 'unknown' when its source has no listing
    - last_listed, listings_since: the last listing that named the file, and how many later ones of its source
      didn't; for a file that none ever named, NULL and all of them
    """
    source = F.substring_index("name", ".", 1).alias("source")
    links = listed.select("name", source, "page_id", "fetched_at").distinct()
    pages = links.select("source", "page_id", "fetched_at").distinct()
    in_order = Window.partitionBy("source").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    later = pages.select("source", "page_id", (F.row_number().over(in_order) - 1).cast("bigint").alias("later"))
    last = links.join(later, ["source", "page_id"]).groupBy("name").agg(F.max("fetched_at").alias("last_listed"), F.min("later").alias("later"))
    listings = pages.groupBy("source").agg(F.count("*").alias("listings"))
    found = landed.select("name", "size", source).join(last, "name", "left").join(listings, "source", "left")
    since = F.coalesce("later", "listings")
    status = F.when(since.isNull(), "unknown").when(since > 0, "withdrawn").otherwise("listed")
    return found.select("name", "size", status.alias("status"), "last_listed", since.alias("listings_since"))


def landed_file_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files of the landing area after all sync runs, with those that their site has withdrawn."""
    pages = read_source(spark, base_dir, "listing_pages").select("page_id", "fetched_at")
    links = select_data_files(spark, base_dir).select("page_id", F.col("target_name").alias("name"))
    return file_status(land_series_files(spark, base_dir).select("name", "size"), links.join(pages, "page_id"))
