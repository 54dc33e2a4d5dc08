"""Dictionaries of the sites that a crawled corpus comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bramble.operators.text import site_vocabularies
from bramble.session import work_dir
from bramble.sources.exchange import read_exchange, write_exchange
from bramble.sources.lines import parse_site_docs


def site_dictionaries(spark: SparkSession, lines: DataFrame, out_dir: str | None = None, size: int = 20000) -> DataFrame:
    """``(url, idx, word, n)``: each site's most frequent words, saved as text under ``out_dir``.

    ``lines(line)`` are raw lines ``<doc id="ID" url="URL">BODY``. Returns the
    dictionaries as read back.
    """
    out = out_dir or work_dir(spark, "site-dictionaries")
    found = site_vocabularies(parse_site_docs(lines), size)
    write_exchange(found, f"{out}/dictionaries")
    return read_exchange(spark, f"{out}/dictionaries", found.schema)
