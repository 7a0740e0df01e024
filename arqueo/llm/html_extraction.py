"""Extract the main text of web pages and remove per-host boilerplate.

Elements that the markup identifies as boilerplate are dropped first, as their text may differ on
every page. The rest is encoded as a token stream of words and block boundaries. A suffix array over
a host's concatenated streams finds the token runs shared by distinct pages, which form the host's
template. Words that match the template are removed and unique content is kept.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    greatest,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    sort_array,
    when,
)
from xxhash import xxh3_128_digest, xxh32_intdigest

from arqueo.llm.arrays import TokenizedTexts, iter_chunks, span_mask, window_hashes
from arqueo.llm.frames import stage_lookup_table
from arqueo.llm.html_blocks import extract_content_blocks
from arqueo.operators.joins import lookup
from arqueo.sources.scratch import stage

_BLOCK_SEPARATOR = "\n"
_STREAMS_SCHEMA = pa.schema(
    [
        ("host", pa.string()),
        ("shards", pa.int64()),
        ("shard", pa.int64()),
        ("stream", pa.binary()),
    ]
)
# A shard only reports runs whose page frequency reaches this fraction of the boilerplate threshold.
_MIN_REPORTED_SHARE = 0.1


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying a run of at least ``run_tokens`` tokens as boilerplate.

    The run must appear on at least a ``share`` fraction of the host's pages and on at least ``pages``
    pages, or on both if the host has only two. Pages with identical text count once. Articles often
    quote or copy each other, so ``article_share`` and ``article_pages`` apply to content marked as an
    article. A block boundary counts as half a run, so a whole block always meets the minimum length.
    """

    run_tokens: int = 8
    share: float = 0.25
    pages: int = 3
    article_share: float = 0.75
    article_pages: int = 5


def learn_templates(
    pages: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    shard_pages: int = 500,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Return the sorted ``runs`` and ``article_runs`` hashes for each ``host`` that has boilerplate.

    Large hosts are partitioned by content hash into shards of about ``shard_pages`` pages and at most
    about ``shard_bytes`` of HTML. Each shard builds its own suffix array, and the counts are summed.
    Shards only omit runs below a tenth of ``rule.share``, which bounds the undercount. A template's
    run count is at most ``1 / share`` times the average number of tokens per page.
    """
    host_pages = pages.select(
        _extract_host("url").alias("host"), col("html").cast("binary")
    ).dropna()
    required_shards = F.ceil(
        greatest(count("*") / shard_pages, F.sum(length("html")) / shard_bytes)
    )
    large_hosts = stage_lookup_table(
        host_pages.groupBy("host")
        .agg(required_shards.alias("shards"))
        .filter("shards > 1"),
        length("host"),
    )
    with_shard_counts = host_pages.join(large_hosts, "host", "left").fillna(
        {"shards": 1}
    )

    def build_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _deduplicate_streams(batches, rule)

    def count_shared_runs(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        distinct_streams = list(
            {stream.as_py() for batch in batches for stream in batch["stream"]}
        )
        host, num_shards, _ = (value.as_py() for value in key)
        min_pages = max(
            ceil(_MIN_REPORTED_SHARE * rule.share * len(distinct_streams)),
            2 if num_shards == 1 else 1,
        )
        run_hashes, counts = find_shared_runs(
            distinct_streams, rule.run_tokens, min_pages
        )
        # An extra row with a null run holds the shard's page count.
        run_column = pa.concat_arrays([pa.array(run_hashes), pa.nulls(1, pa.int64())])
        yield pa.record_batch(
            {
                "host": [host] * len(run_column),
                "run": run_column,
                "pages": [*counts, len(distinct_streams)],
            }
        )

    sharded_streams = with_shard_counts.mapInArrow(
        build_streams, "host string, shards bigint, shard bigint, stream binary"
    )
    shard_run_counts = sharded_streams.groupBy("host", "shards", "shard").applyInArrow(
        count_shared_runs, "host string, run bigint, pages bigint"
    )
    run_totals = stage(
        shard_run_counts.groupBy("host", "run").agg(F.sum("pages").alias("pages"))
    )
    host_totals = run_totals.filter("run IS NULL").select(
        "host", col("pages").alias("total")
    )
    page_count = col("pages")
    total_pages = col("total")
    boilerplate_runs = lookup(
        run_totals.filter("run IS NOT NULL"), host_totals, ["host"]
    ).filter(
        page_count
        >= greatest(
            lit(2), least(lit(rule.pages), total_pages), rule.share * total_pages
        )
    )
    is_article_boilerplate = page_count >= greatest(
        lit(rule.article_pages), rule.article_share * total_pages
    )
    return boilerplate_runs.groupBy("host").agg(
        sort_array(collect_list("run")).alias("runs"),
        sort_array(collect_list(when(is_article_boilerplate, col("run")))).alias(
            "article_runs"
        ),
    )


def extract_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    rule: BoilerplateRule = BoilerplateRule(),
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, with the content blocks of its full ``html`` joined by spaces.

    If ``templates`` is omitted, it is learned from ``pages``; otherwise it must have been learned with
    the same rule. Null or empty HTML yields empty text, and malformed HTML is parsed on a best-effort
    basis. Pages whose URL is null or has no host are cleaned using markup only. Duplicate pages all
    keep their text. IDs pass through unchanged, and empty input returns no rows.
    """
    templates = learn_templates(pages, rule) if templates is None else templates
    template_lookup = stage_lookup_table(
        templates, length("host") + 8 * (size("runs") + size("article_runs"))
    )
    joined_df = pages.select(
        "page_id", "url", "html", _extract_host("url").alias("host")
    ).join(template_lookup, "host", "left")

    @arrow_udf("string")
    def extract_main_text(
        htmls: pa.Array, runs: pa.Array, article_runs: pa.Array
    ) -> pa.Array:
        def extract_page_text(html: pa.Scalar, *host_templates: pa.ListScalar) -> str:
            blocks, is_article = extract_content_blocks(
                (html.as_py() or b"").decode(errors="replace")
            )
            template = host_templates[is_article].values
            return (
                _remove_boilerplate(blocks, template.to_numpy(), rule)
                if template
                else " ".join(blocks)
            )

        return pa.array(
            map(extract_page_text, htmls, runs, article_runs),
            pa.string(),
            size=len(htmls),
        )

    return joined_df.select(
        "page_id",
        "url",
        extract_main_text(col("html").cast("binary"), "runs", "article_runs").alias(
            "text"
        ),
    )


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix offsets sorted by their first ``depth`` tokens, then by position, and a mask of where that prefix changes.

    Uses prefix doubling (Manber and Myers, 1993), re-sorting only the suffixes that are still tied.
    """
    suffix_array = np.arange(len(tokens))
    ranks = np.zeros(len(tokens) + depth, np.int64)
    tied = np.arange(len(tokens))
    keys = tokens
    prefix_length = 1
    while True:
        sort_order = np.argsort(keys, kind="stable" if prefix_length == depth else None)
        suffix_array[tied], keys = suffix_array[tied][sort_order], keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        ranks[suffix_array[tied]] = 1 + np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        if prefix_length == depth:
            return suffix_array, np.diff(ranks[suffix_array], prepend=0) > 0
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        step = min(prefix_length, depth - prefix_length)
        suffix_array[tied] = np.sort(suffix_array[tied])
        keys = ranks[suffix_array[tied]] * len(ranks) + ranks[suffix_array[tied] + step]
        prefix_length = prefix_length + step


def find_shared_runs(
    streams: list[bytes], run_tokens: int, min_streams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and stream count of each token run that appears in at least ``min_streams`` streams."""
    tokenized = TokenizedTexts(streams)
    tokens = tokenized.hashes()
    suffix_array, is_group_start = build_suffix_array(tokens, run_tokens)
    run_ids = np.cumsum(is_group_start)
    stream_ids = np.repeat(np.arange(len(streams)), tokenized.counts)[suffix_array]
    within_stream = suffix_array + run_tokens <= tokenized.firsts[stream_ids + 1]
    suffix_array = suffix_array[within_stream]
    run_ids = run_ids[within_stream]
    stream_ids = stream_ids[within_stream]
    is_new_run = np.diff(run_ids, prepend=0) > 0
    counts = np.bincount(run_ids[is_new_run | (np.diff(stream_ids, prepend=-1) != 0)])[
        run_ids[is_new_run]
    ]
    is_frequent = counts >= min_streams
    return (
        window_hashes(tokens, run_tokens)[suffix_array[is_new_run][is_frequent]].view(
            np.int64
        ),
        counts[is_frequent],
    )


def _extract_host(url_col: str) -> Column:
    host = regexp_extract(
        url_col, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return nullif(lower(host), lit(""))


def _encode_stream(blocks: list[str], rule: BoilerplateRule) -> bytes:
    boundary = f" {_BLOCK_SEPARATOR}" * ceil(rule.run_tokens / 2) + " "
    return boundary.join(["", *blocks, ""]).encode()


def _deduplicate_streams(
    batches: Iterator[pa.RecordBatch], rule: BoilerplateRule
) -> Iterator[pa.RecordBatch]:
    """Encode pages as streams and assign shards. Duplicates hash to the same shard, so each task emits only the first."""
    seen: set[tuple[str, bytes]] = set()
    for batch in batches:
        host_shard_counts = zip(batch["host"].to_pylist(), batch["shards"].to_pylist())
        for chunk in iter_chunks(batch["html"]):
            rows = []
            for html, (host, num_shards) in zip(chunk, host_shard_counts):
                blocks, _ = extract_content_blocks(html.decode(errors="replace"))
                stream = _encode_stream(blocks, rule)
                digest = xxh3_128_digest(stream)
                if blocks and (host, digest) not in seen:
                    seen.add((host, digest))
                    rows.append(
                        dict(
                            zip(
                                _STREAMS_SCHEMA.names,
                                (
                                    host,
                                    num_shards,
                                    xxh32_intdigest(digest) % num_shards,
                                    stream,
                                ),
                            )
                        )
                    )
            yield pa.RecordBatch.from_pylist(rows, _STREAMS_SCHEMA)


def _remove_boilerplate(
    blocks: list[str], template: np.ndarray, rule: BoilerplateRule
) -> str:
    """Join the blocks without the words that match the template, keeping short matches that spill over from an adjacent block."""
    tokens = TokenizedTexts([_encode_stream(blocks, rule)]).hashes()
    run_hashes = window_hashes(tokens, rule.run_tokens).view(np.int64)
    match_starts = np.flatnonzero(
        template.take(np.searchsorted(template, run_hashes), mode="clip") == run_hashes
    )
    is_matched = span_mask(len(tokens), match_starts, match_starts + rule.run_tokens)
    content_words = []
    block_end = 0
    for block in blocks:
        words = block.split(" ")
        block_end += ceil(rule.run_tokens / 2) + len(words)
        block_mask = is_matched[block_end - len(words) : block_end]
        if block_mask.any():
            for start, stop in np.flatnonzero(
                np.diff(block_mask, prepend=False, append=False)
            ).reshape(-1, 2)[::-1]:
                if stop - start >= min(rule.run_tokens, len(block_mask)):
                    del words[start:stop]
        content_words += words
    return " ".join(content_words)
