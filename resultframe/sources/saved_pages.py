"""Read folders of saved result pages, one page per file: ``exam-<exam_id>/.../ticket-<ticket>.html``.

The ticket is percent-encoded, so spaces, slashes and leading zeros are preserved.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    replace,
    try_url_decode,
)

from resultframe.scraping.pages import DEFAULT_PAGE_LAYOUT, PageLayout
from resultframe.session import setting
from resultframe.storage.folder import require_folder
from resultframe.storage.table_set import TableSet

_PAGE_PATH_PATTERN = r".*/exam-(-?[0-9]+)/(?:[^/]+/)*ticket-([^/]*)\.html$"
_HEAD_BYTES = 2**13


def read_saved_pages(
    spark: SparkSession, folder: str, layout: PageLayout = DEFAULT_PAGE_LAYOUT
) -> DataFrame:
    """Read one row per ticket file: ``exam_id`` (null if not in the path), ``hallticket``, ``html``, ``has_marker``."""
    files = spark.read.text(
        require_folder(spark, folder),
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter="ticket-*.html",
    )
    path = _percent_decode(col("_metadata.file_path"))
    pages = files.select(
        regexp_extract(path, _PAGE_PATH_PATTERN, 1).try_cast("long").alias("exam_id"),
        _percent_decode(regexp_extract(path, r"/ticket-([^/]*)\.html$", 1)).alias(
            "hallticket"
        ),
        make_valid_utf8("value").alias("html"),
    )
    return pages.withColumn("has_marker", layout.has_marker())


def import_saved_pages(spark: SparkSession, folder: str, output_dir: str) -> TableSet:
    """Import a folder of saved pages into the ``pages`` table in ``output_dir``."""
    # By default Spark packs only a few dozen small files into a partition, which would write many small output files.
    # Coalescing doesn't help: files are assigned in size order, so the first task would get all the largest pages.
    with setting(spark, "spark.sql.files.openCostInBytes", str(_HEAD_BYTES)):
        return TableSet(spark, output_dir).publish(
            {"pages": read_saved_pages(spark, folder)}
        )


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
