"""Downloaded sitemap files: their URL entries, and why a file could not be read."""

from __future__ import annotations

from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

ENTRY = StructType().add("loc", StringType()).add("lastmod", StringType())
PARSED = StructType().add("entries", ArrayType(ENTRY)).add("problem", StringType())
DAY = r"^\d{4}-\d{2}-\d{2}$"
MOMENT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$"


def _local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _entry(url: ElementTree.Element) -> dict[str, str | None]:
    """The first ``loc`` and ``lastmod`` directly under a ``url`` element; those of images are deeper."""
    found: dict[str, str | None] = {"loc": None, "lastmod": None}
    for child in url:
        name = _local_name(child)
        if name in found and found[name] is None:
            found[name] = child.text or None
    return found


def read_sitemap(body: str | None) -> tuple[list[dict[str, str | None]] | None, str | None]:
    """(entries, None) of a well-formed sitemap, else (None, the reason why it can't be read)."""
    if body is None:
        return None, "no body"
    try:
        root = ElementTree.fromstring(body)
    except (ElementTree.ParseError, ValueError) as error:
        return None, f"not well-formed: {error}"
    if _local_name(root) != "urlset":
        return None, f"root element is {_local_name(root)}"
    return [_entry(url) for url in root if _local_name(url) == "url"], None


@F.pandas_udf(PARSED)
def parsed_sitemap(bodies: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([read_sitemap(b) for b in bodies], columns=["entries", "problem"])


def latest_sitemaps(downloads: DataFrame) -> DataFrame:
    """The latest successful download of each file, parsed: ``entries`` or the ``problem``."""
    latest = downloads.where(F.col("status") == 200).groupBy("sitemap_file").agg(
        F.max_by(F.struct("download_id", "body"), F.struct("fetched_at", "download_id")).alias("d"))
    return latest.select("sitemap_file", "d.download_id", parsed_sitemap("d.body").alias("p")) \
        .select("sitemap_file", "download_id", "p.entries", "p.problem")


def sitemap_entries(parsed: DataFrame) -> DataFrame:
    """One row per URL entry with its place in the file and its change time in UTC."""
    rows = parsed.select("sitemap_file", F.posexplode("entries").alias("_pos", "e"))
    text = F.col("e.lastmod")
    moment = F.when(text.rlike(DAY), F.concat(text, F.lit("T00:00:00Z"))) \
              .when(text.rlike(MOMENT), text)
    return rows.select("sitemap_file", (F.col("_pos") + 1).cast("int").alias("position"),
                       F.col("e.loc").alias("loc"), moment.try_cast("timestamp").alias("lastmod"))


def unreadable_sitemaps(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("problem").isNotNull()).select("sitemap_file", "download_id", "problem")
