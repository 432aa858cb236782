"""A fixed quarter of the documents that no model learns from."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for documents kept for measuring: the CRC-32 of the id's text leaves 2 when divided by 4."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2
