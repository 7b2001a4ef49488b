"""Separate out rows that cannot match a join, to avoid shuffling them.

Each join key on the other side sets one bit in a bounded bitmap (a single-hash Bloom filter), which
is broadcast in pages. This module uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.workspace import checkpoint

# 32 MB, for a false positive rate of 2% with 5 million keys and 31% with 100 million.
MAX_SIEVE_BITS = 2**28
BITS_PER_KEY = 64
# Log2 of the number of bits in a Spark bitmap.
_PAGE_SHIFT = 15


def prefilter_by_keys(
    df: DataFrame, key: Column, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys`` and rows where it definitely is not.

    ``keys`` has ``key_count`` rows and a single column of the same type as ``key``. Neither output
    is shuffled.
    """
    n_pages = max(min(key_count * BITS_PER_KEY, MAX_SIEVE_BITS) >> _PAGE_SHIFT, 1)

    def get_page_and_bit(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        page = F.pmod(F.shiftright(hashed, _PAGE_SHIFT), F.lit(n_pages))
        return page, hashed.bitwiseAND(2**_PAGE_SHIFT - 1).cast("int")

    # Repartition before aggregating, or every task would shuffle a nearly empty partial bitmap.
    bit_positions = (
        keys.select(*get_page_and_bit(keys[0])).toDF("page", "bit").repartition("page")
    )
    bloom_filter = checkpoint(
        bit_positions.groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits"))
    )

    page, bit = get_page_and_bit(key)
    hex_byte = F.hex(F.substr(bloom_filter["bits"], F.shiftright(bit, 3) + 1, F.lit(1)))
    is_set = F.getbit(F.conv(hex_byte, 16, 10).cast("int"), bit % 8) == 1
    might_match = (page == bloom_filter["page"]) & is_set
    return tuple(
        df.join(F.broadcast(bloom_filter), might_match, how) for how in ("semi", "anti")
    )
