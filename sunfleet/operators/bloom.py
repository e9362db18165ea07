"""Pre-filtering that drops most unmatched rows before a shuffle join, when the lookup table is too large to broadcast.

The filter is a blocked Bloom filter (Putze, Sanders and Singler, 2007) implemented with built-in functions: each key
sets a few bits of one 64-bit word. The words are grouped into pages, and only the pages are broadcast.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize

# Upper bound on the filter size. Once it is reached, additional keys increase the false positive rate.
MAX_FILTER_BYTES = 128 * 2**20

_BITS_PER_KEY = 16
_WORDS_PER_PAGE = 512
_MAX_PROBES = 6


def apply_bloom_filter(
    df: DataFrame, lookup: Lookup, join_keys: Sequence[str]
) -> DataFrame:
    """Keep all rows whose join key is in `lookup`, with a false positive rate of about 0.5%. `df` is not shuffled."""
    page_bits = 64 * _WORDS_PER_PAGE
    n_keys = max(lookup.n_rows, 1)
    n_pages = min(
        ceil(_BITS_PER_KEY * n_keys / page_bits), 8 * MAX_FILTER_BYTES // page_bits
    )
    n_probes = min(ceil(n_pages * page_bits / n_keys / 2), _MAX_PROBES)

    # Cast to the lookup's key types, because equal values of different types hash differently.
    key_exprs = ", ".join(
        f"try_cast({name} AS {lookup.table.schema[name].dataType.simpleString()})"
        for name in join_keys
    )
    word_idx = f"pmod(xxhash64({key_exprs}), {n_pages * _WORDS_PER_PAGE})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64(1, {key_exprs}), {6 * n}) & 63))"
        for n in range(n_probes)
    )

    zeros_df = df.sparkSession.range(n_pages * _WORDS_PER_PAGE).selectExpr(
        "id AS word_no", "0L AS bits"
    )
    words_df = summarize(
        zeros_df.union(lookup.table.selectExpr(word_idx, mask)),
        ["word_no"],
        "bit_or(bits) AS bits",
    )
    sorted_words_expr = (
        "sort_array(collect_list(struct(word_no, bits))).bits AS bloom_words"
    )
    pages_df = summarize(
        words_df, [f"word_no DIV {_WORDS_PER_PAGE} AS bloom_page"], sorted_words_expr
    )
    page_condition = f"bloom_page = {word_idx} DIV {_WORDS_PER_PAGE}"
    word_expr = f"bloom_words[int({word_idx} % {_WORDS_PER_PAGE})]"
    return df.join(
        broadcast(pages_df),
        expr(f"{page_condition} AND (({mask}) & ~{word_expr}) = 0"),
        "left_semi",
    )


def approx_semi_join(
    df: DataFrame, lookup: Lookup, join_keys: Sequence[str]
) -> DataFrame:
    """Semi-join without shuffling `df`: exact if `lookup` can be broadcast, otherwise approximated by a Bloom filter."""
    if lookup.is_small:
        return lookup.select(*join_keys).attach(df, join_keys, "left_semi")
    return apply_bloom_filter(df, lookup, join_keys)
