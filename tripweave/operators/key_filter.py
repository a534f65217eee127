"""Bloom filtering before a join, to avoid shuffling rows that cannot match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    pmod,
    shiftright,
)

from tripweave.functions.columns import is_true, get_unused_column_name
from tripweave.operators.lookups import fits_broadcast
from tripweave.operators.skew import key_hash
from tripweave.session import checkpointed

# Number of Bloom filter blocks and 64-bit words per block: 4 MB in total, regardless of key count.
BLOCKS, BLOCK_WORDS = 16_384, 32


def split_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `lookup`. Each output scans `rows`.

    Uses a blocked Bloom filter (Putze, Sanders and Singler, 2007), so possible matches still need the join. The
    false positive rate grows with the number of keys. If the session can't broadcast the filter, all rows are
    returned as possible matches.
    """
    if not fits_broadcast(rows.sparkSession, BLOCKS):
        return rows, rows.limit(0)
    hashed = key_hash(keys)
    one = lit(1).cast("bigint")
    block_index = pmod(shiftright(hashed, 32), BLOCKS)
    word_index = pmod(shiftright(hashed, 18), BLOCK_WORDS).cast("int")
    bits = [
        call_function(
            "shiftleft", one, pmod(shiftright(hashed, offset), 64).cast("int")
        )
        for offset in (0, 6, 12)
    ]
    mask = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])

    key_masks = lookup.select(
        block_index.alias("block"), word_index.alias("word"), mask.alias("mask")
    )
    merged_words = array(
        *(expr(f"bit_or(if(word = {i}, mask, 0))") for i in range(BLOCK_WORDS))
    )
    block_col = get_unused_column_name(rows, "_block")
    words_col = get_unused_column_name(rows, "_words")
    bloom_filter = checkpointed(
        key_masks.groupBy("block").agg(merged_words).toDF(block_col, words_col)
    )

    probed = rows.join(broadcast(bloom_filter), block_index == col(block_col), "left")
    might_match = is_true(get(words_col, word_index).bitwiseAND(mask) == mask)
    return probed.filter(might_match).drop(block_col, words_col), probed.filter(
        ~might_match
    ).drop(block_col, words_col)
