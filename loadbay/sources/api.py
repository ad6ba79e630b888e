"""Paged JSON APIs fetched on the executors through Spark's Python data source API.

Each input partition fetches a range of pages; a page becomes one row holding its
number and its raw body.  Parsing the body and exploding its items runs in Spark's
JSON functions, so Python only moves bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SOURCE_NAME = "loadbay_paged_json"


class PageFetchError(RuntimeError):
    """A page that could not be fetched; the message names it."""


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        self.first = first
        self.last = last


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict):
        self.template = options["url_template"]
        self.pages = int(options["pages"])
        self.per_partition = max(1, int(options.get("pages_per_partition", "1")))
        self.timeout = float(options.get("timeout", "60"))

    def partitions(self):
        return [
            PageRange(first, min(first + self.per_partition - 1, self.pages))
            for first in range(1, self.pages + 1, self.per_partition)
        ]

    def read(self, partition: PageRange):
        from urllib.request import urlopen

        for page in range(partition.first, partition.last + 1):
            url = self.template.replace("{page}", str(page))
            try:
                with urlopen(url, timeout=self.timeout) as response:
                    body = response.read().decode("utf-8")
            except Exception as exc:
                raise PageFetchError(f"fetching page {page} from {url} failed: {exc}") from exc
            yield (page, body)


class PagedJsonSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return "page int, body string"

    def reader(self, schema):
        return PagedJsonReader(self.options)


def read_api(
    spark: SparkSession,
    url_template: str,
    pages: int,
    schema: T.StructType,
    items_field: str = "items",
    pages_per_partition: int = 1,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
) -> DataFrame:
    """Every item of pages 1..``pages`` of ``url_template`` (``{page}`` is the page number).

    Returns the page number and the item's fields typed by ``schema``.
    """
    spark.dataSource.register(PagedJsonSource)
    raw = (
        spark.read.format(SOURCE_NAME)
        .option("url_template", url_template)
        .option("pages", str(pages))
        .option("pages_per_partition", str(pages_per_partition))
        .load()
    )
    doc = T.StructType([T.StructField(items_field, T.ArrayType(schema))])
    opts = {"timestampFormat": timestamp_format, "timestampNTZFormat": timestamp_format, "dateFormat": "yyyy-MM-dd"}
    parsed = raw.select("page", F.from_json("body", doc, opts).alias("doc"))
    items = parsed.select("page", F.posexplode(f"doc.{items_field}").alias("item_no", "item"))
    return items.select(F.col("page").cast("int").alias("page"), "item_no", "item.*")
