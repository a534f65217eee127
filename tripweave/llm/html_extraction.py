"""Extract the main text of web pages by removing boilerplate shared across pages of the same host.

Each page is converted to a token stream of each block's tag followed by its words. A suffix array over a host's
streams finds long substrings shared by distinct pages, and the words they cover are treated as boilerplate. A final
filter drops unique text that the markup places outside the main content, such as an advert that differs on every page.

Large hosts are partitioned into shards, each with its own suffix array. A substring that occurs in a given fraction of
a host's pages reaches that fraction in at least one shard (Savasere, Omiecinski and Navathe, 1995), so each shard
generates candidates and a second pass counts them across the whole host. The result is independent of the sharding.
"""

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    struct,
    xxhash64,
)

from tripweave.llm.columns import (
    BatchResults,
    decode_texts,
    make_text_udf,
    with_struct_fields,
)
from tripweave.llm.html_blocks import FURNITURE, PLAIN, BlockParser
from tripweave.llm.suffix_array import find_shared_substrings
from tripweave.llm.words import (
    WordBatch,
    ranges_to_mask,
    group_sums,
    counts_to_offsets,
    expand_group_indices,
    mask_to_ranges,
)
from tripweave.operators.lookups import Lookup
from tripweave.session import checkpointed


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying repeated text as boilerplate.

    A sequence of `min_tokens` tokens is boilerplate if it occurs in at least `min_pages` pages and `min_share` of the
    host's pages. Inside an article or main element, the stricter `article_pages` and `article_share` thresholds
    apply, since articles can quote each other.
    """

    min_tokens: int = 8
    min_pages: int = 2
    min_share: float = 0.1
    article_pages: int = 5
    article_share: float = 0.6


SHARD_BYTES = 1 << 20

# In a shard with fewer pages than this, nearly every substring would become a candidate.
MIN_SHARD_PAGES = 64


class _PageSerializer:
    """Parses pages into compressed lists of blocks, which are much cheaper to shuffle than raw HTML."""

    def __init__(self):
        self._blocks_of = BlockParser()
        self._compress = zstandard.ZstdCompressor().compress

    def __call__(self, pages: pa.Array) -> BatchResults:
        json_pages = (
            json.dumps(self._blocks_of(html), ensure_ascii=False)
            for html in decode_texts(pages)
        )
        return {"blocks": [self._compress(blocks.encode()) for blocks in json_pages]}


class _TokenStream:
    """The concatenated tokens of all pages in a shard."""

    def __init__(self, pages: pa.Table):
        decompress = zstandard.ZstdDecompressor().decompress
        blocks_by_page = [
            json.loads(decompress(compressed))
            for compressed in pages["blocks"].to_pylist()
        ]
        blocks = [block for page in blocks_by_page for block in page]
        self.texts = [text for _, _, text in blocks]
        self.roles = np.array([role for _, role, _ in blocks], np.int64)
        self.block_offsets = counts_to_offsets([len(page) for page in blocks_by_page])
        self.block_pages = expand_group_indices(np.diff(self.block_offsets))[0]
        self.tokens = WordBatch(
            pa.array([f"<{tag}> {text}" for tag, _, text in blocks], pa.large_string())
        )
        self.page_offsets = self.tokens.offsets[self.block_offsets]

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        return self.tokens.run_hashes(starts, starts + length).view(np.int64)

    def occurrences(
        self, substring_hashes: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the page index, token position and index into `substring_hashes` of every match."""
        page_indices, offsets = expand_group_indices(
            np.maximum(np.diff(self.page_offsets) - length + 1, 0)
        )
        starts = self.page_offsets[page_indices] + offsets
        indices = pd.Index(substring_hashes).get_indexer(self.hashes(starts, length))
        return page_indices[indices >= 0], starts[indices >= 0], indices[indices >= 0]

    def per_page(
        self, reducer: np.ufunc, block_values: np.ndarray, initial: int
    ) -> np.ndarray:
        result = np.full(len(self.block_offsets) - 1, initial)
        reducer.at(result, self.block_pages, block_values)
        return result


def _build_host_table(pages: pa.Table, /, **columns: np.ndarray) -> pa.Table:
    table = pa.table(columns)
    return table.append_column("host", pa.repeat(pages["host"][0], len(table)))


def _find_candidate_substrings(pages: pa.Table, rule: BoilerplateRule) -> pa.Table:
    stream = _TokenStream(pages)
    host_pages = pages["host_pages"][0].as_py()
    min_pages = (
        int(max(rule.min_pages, rule.min_share * host_pages)) * len(pages) / host_pages
    )
    starts = find_shared_substrings(
        stream.tokens.hashes, stream.page_offsets, rule.min_tokens, min_pages
    )
    return _build_host_table(pages, substring=stream.hashes(starts, rule.min_tokens))


def _count_candidate_pages(
    pages: pa.Table, candidates: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    if not len(pages) or not len(candidates):
        return pa.schema(
            {"substring": pa.int64(), "pages": pa.int64(), "host": pa.string()}
        ).empty_table()
    substring_hashes = candidates["substring"][0].values.to_numpy()
    page_indices, _, indices = _TokenStream(pages).occurrences(
        substring_hashes, rule.min_tokens
    )
    matched, counts = np.unique(
        np.unique(indices * len(pages) + page_indices) // len(pages), return_counts=True
    )
    return _build_host_table(pages, substring=substring_hashes[matched], pages=counts)


def _max_page_count_per_token(
    stream: _TokenStream, frequent_substrings: pa.Table, length: int
) -> np.ndarray:
    """For each token, return the maximum page count among the frequent substrings that cover it."""
    max_counts = np.zeros(len(stream.tokens), np.int64)
    if len(frequent_substrings):
        _, starts, indices = stream.occurrences(
            frequent_substrings["substring"][0].values.to_numpy(), length
        )
        counts = frequent_substrings["pages"][0].values.to_numpy()[indices]
        for offset in range(length):
            max_counts[starts + offset] = np.maximum(
                max_counts[starts + offset], counts
            )
    return max_counts


def _extract_shard_text(
    pages: pa.Table, frequent_substrings: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    stream = _TokenStream(pages)
    host_pages = pages["host_pages"].to_numpy()
    tokens = stream.tokens
    sentinel = np.iinfo(np.int64).max - 1
    body_roles = stream.per_page(
        np.maximum, np.where(stream.roles == FURNITURE, PLAIN, stream.roles), PLAIN
    )
    is_body = stream.roles == body_roles[stream.block_pages]

    page_counts = _max_page_count_per_token(
        stream, frequent_substrings, rule.min_tokens
    )
    # A fully shared body is a duplicate article, so only text that occurs in even more pages counts as boilerplate.
    block_min_counts = np.where(
        is_body, np.minimum.reduceat(page_counts, tokens.offsets[:-1]), sentinel
    )
    duplicate_counts = stream.per_page(np.minimum, block_min_counts, sentinel)
    article_thresholds = np.maximum(
        rule.article_pages, rule.article_share * host_pages
    )[stream.block_pages]
    thresholds = np.maximum(
        duplicate_counts[stream.block_pages] + 1,
        article_thresholds * (is_body & (stream.roles != PLAIN)),
    )
    is_removed = _build_removal_mask(
        page_counts >= thresholds[tokens.owners], tokens, rule.min_tokens
    )

    n_removed = group_sums(is_removed, tokens.offsets)
    n_remaining = tokens.counts - 1 - n_removed
    lines = [[] for _ in range(len(pages))]
    for block in np.flatnonzero(is_body & (n_remaining > 0)).tolist():
        text = stream.texts[block]
        if n_removed[block]:
            removal_mask = is_removed[
                tokens.offsets[block] + 1 : tokens.offsets[block + 1]
            ]
            text = " ".join(
                word
                for word, should_remove in zip(text.split(" "), removal_mask)
                if not should_remove
            )
        lines[stream.block_pages[block]].append(text)
    columns = {
        "text": pa.array(map("\n".join, lines), pa.string()),
        "n_repeated_words": group_sums(n_removed, stream.block_offsets),
        "n_disowned_words": group_sums(n_remaining * ~is_body, stream.block_offsets),
    }
    return pa.table({"page_id": pages["page_id"], "url": pages["url"], **columns})


def _build_removal_mask(
    is_covered: np.ndarray, tokens: WordBatch, min_words: int
) -> np.ndarray:
    """Mask long repeated spans within a block, and whole blocks that repeat except for a few words, such as a date."""
    is_word = np.ones(len(tokens), bool)
    is_word[tokens.offsets[:-1]] = False
    starts, ends = mask_to_ranges(is_covered & is_word, tokens.offsets)
    is_long = ends - starts >= min_words
    unique_words = group_sums(~is_covered & is_word, tokens.offsets)
    is_template = (unique_words < min_words) & (2 * unique_words < tokens.counts - 1)
    return ranges_to_mask(len(tokens), starts[is_long], ends[is_long]) | (
        is_template[tokens.owners] & is_word
    )


def _replicate_to_shards(df: DataFrame, hosts_df: DataFrame, *columns: str):
    """Collect each host's rows into parallel arrays, replicate them to its shards and group by host and shard.

    Only substrings that occur in a minimum fraction of pages are included, so array size is bounded by a small
    multiple of the page length.
    """
    collected_df = (
        df.groupBy("host")
        .agg(collect_list(struct(*columns)).alias("rows"))
        .join(hosts_df, "host")
    )
    shard = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    return collected_df.select(
        "host", shard, *(col("rows")[name].alias(name) for name in columns)
    ).groupBy("host", "shard")


def extract_main_text(
    pages: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per page with `page_id`, `url` and the main `text` of its full `html`, one block per line.

    `n_repeated_words` counts words removed as host-level boilerplate, and `n_disowned_words` counts additional words
    removed because the markup places them outside the article. Pages are parsed once and shuffled once, compressed.

    Null or empty pages produce empty text. Pages without a host are not compared with other pages. Duplicate rows
    count as separate pages and get identical text, and fully duplicated pages retain their text. Ids are passed
    through unchanged, other columns are ignored, and empty input returns no rows.
    """
    host = coalesce(lower(regexp_extract("url", "://([^/?#]*)", 1)), lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    n_pages = count("*")
    n_shards = least(
        ceil(F.sum(octet_length("html")) / shard_bytes),
        floor(n_pages / MIN_SHARD_PAGES),
    )
    hosts_df = pages.groupBy("host").agg(
        n_pages.alias("host_pages"), greatest(n_shards, lit(1)).alias("shards")
    )
    hosts_df = checkpointed(hosts_df)

    parsed_df = with_struct_fields(
        pages, make_text_udf("blocks binary", _PageSerializer)("html")
    ).drop("html")
    parsed_df = parsed_df.withColumn("shard", xxhash64("page_id", "url", "blocks"))
    joined_df = Lookup(hosts_df, ["host"]).join_to(
        parsed_df, "left", "shard", origin=pages
    )
    by_shard = joined_df.withColumn("shard", pmod("shard", "shards")).groupBy(
        "host", "shard"
    )

    valid_hosts_df = hosts_df.where(col("host") != "")
    candidates_df = by_shard.applyInArrow(
        lambda shard: _find_candidate_substrings(shard, rule),
        "substring bigint, host string",
    ).distinct()
    counts_df = by_shard.cogroup(
        _replicate_to_shards(candidates_df, valid_hosts_df, "substring")
    ).applyInArrow(
        lambda shard, candidates: _count_candidate_pages(shard, candidates, rule),
        "substring bigint, pages bigint, host string",
    )
    totals_df = (
        counts_df.groupBy("host", "substring")
        .agg(F.sum("pages").alias("pages"))
        .join(valid_hosts_df, "host")
    )
    frequent_df = totals_df.where(
        col("pages")
        >= greatest(lit(rule.min_pages), rule.min_share * col("host_pages"))
    )
    id_type = pages.schema["page_id"].dataType.simpleString()
    return by_shard.cogroup(
        _replicate_to_shards(frequent_df, valid_hosts_df, "substring", "pages")
    ).applyInArrow(
        lambda shard, frequent_substrings: _extract_shard_text(
            shard, frequent_substrings, rule
        ),
        f"page_id {id_type}, url string, text string, n_repeated_words bigint, n_disowned_words bigint",
    )
