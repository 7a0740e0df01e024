"""Detect license notices, including reworded ones, using only built-in DataFrame functions.

A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Text
blocks and templates are treated as word sets and matched with an exact set containment join. The
join applies prefix, length and positional filters over words ordered by ascending corpus frequency
(Xiao, Wang, Lin and Yu, 2008).
"""

import json
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from arqueo.llm.frames import ascii_lower, create_literal_df, null_to_empty
from arqueo.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from arqueo.operators.projection import evaluate_once
from arqueo.sources.scratch import stage

_WORD_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Split only after a line that ends a sentence or precedes a blank line, so a wrapped notice stays in one block.
_BLOCK_SEPARATOR = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|[ \t\r]*+\n)"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and the licenses named or quoted anywhere in its ``text``.

    ``places`` lists the zero-based ``word`` offset and ``label`` of each exact match of one of the ``phrases``.
    ``matches`` lists the zero-based ``block``, ``template`` index, ``label`` and ``containment`` for each block
    that contains at least a ``min_containment`` fraction of a template's words; ``closest`` flags the block's
    best match per family. ``labels`` holds the sorted labels of the phrase matches and closest template
    matches. ``score`` is the maximum containment, with a phrase match counting as 1. Templates are
    broadcast, and document text is never shuffled.

    Null or empty text has no words and scores 0. Tied templates are all flagged as closest. IDs pass
    through unchanged, including nulls and duplicates, and empty input returns no rows.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    template_words = [set(_split_words(template.text)) for template in templates]
    vocabulary = sorted(set().union(*template_words))
    df = stage(
        _read(documents, vocabulary, phrases).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    blocks = df.select("row", posexplode("blocks").alias("block", "words"))
    word_counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    rank_by_word = {
        word: rank
        for rank, word in enumerate(
            sorted(vocabulary, key=lambda word: word_counts.get(word, 0))
        )
    }
    template_ranks = [sorted(map(rank_by_word.get, words)) for words in template_words]
    matches = _match_by_containment(
        blocks, rank_by_word, templates, template_ranks, min_containment
    )
    matches_by_row = matches.groupBy("row").agg(
        sort_array(collect_list("match")).alias("matches")
    )
    df = df.drop("blocks").join(matches_by_row, "row", "left")
    df = df.withColumn("matches", coalesce("matches", array()))
    return df.selectExpr(
        "doc_id",
        "n_words",
        "places",
        "matches",
        "sort_array(array_union(places.label, filter(matches, match -> match.closest).label)) AS labels",
        "IF(size(places) > 0, 1D, coalesce(array_max(matches.containment), 0D)) AS score",
    )


def _split_words(text: str) -> list[str]:
    return [
        word
        for word in re.split(_WORD_SEPARATOR, text.encode().lower().decode())
        if word
    ]


def _read(
    documents: DataFrame, vocabulary: Sequence[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Extract word counts, phrase matches and block word sets, dropping out-of-vocabulary words as they cannot add to an overlap."""
    blocks = split(ascii_lower(null_to_empty("text")), _BLOCK_SEPARATOR)
    tokenized_blocks = transform(
        blocks, lambda block: array_remove(split(block, _WORD_SEPARATOR), "")
    )
    df = evaluate_once(
        documents.select("doc_id", "text"), blocks=tokenized_blocks
    ).drop("text")
    df = evaluate_once(df, words=flatten("blocks"))
    phrase_matches = [
        _find_phrase_positions(col("words"), _split_words(phrase), label)
        for phrase, label in phrases.items()
        if _split_words(phrase)
    ]
    word_sets = transform(
        "blocks",
        lambda words: array_distinct(
            F.filter(words, lambda word: word.isin(vocabulary))
        ),
    )
    return df.select(
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        sort_array(
            concat(
                array().cast("array<struct<word bigint, label string>>"),
                *phrase_matches,
            )
        ).alias("places"),
        word_sets.alias("blocks"),
    )


def _find_phrase_positions(words: Column, phrase: Sequence[str], label: str) -> Column:
    def matches_at(start: Column) -> Column:
        return reduce(
            and_,
            (get(words, start + offset) == word for offset, word in enumerate(phrase)),
        )

    starts = F.filter(sequence(lit(0), size(words) - 1), matches_at)
    phrase_matches = transform(
        starts,
        lambda start: struct(
            start.cast("bigint").alias("word"), lit(label).alias("label")
        ),
    )
    return when(array_contains(words, phrase[0]), phrase_matches).otherwise(array())


def _match_by_containment(
    blocks: DataFrame,
    rank_by_word: Mapping[str, int],
    templates: Sequence[LicenseTemplate],
    template_ranks: list[list[int]],
    min_containment: float,
) -> DataFrame:
    """Return the ``row`` and ``match`` for each block-template pair that reaches ``min_containment``.

    ``template_ranks`` holds each template's words as sorted frequency ranks.
    """
    words_by_rank = sorted(rank_by_word, key=rank_by_word.get)
    index_rows = []
    for template_id, (template, ranks) in enumerate(zip(templates, template_ranks)):
        min_overlap = ceil(min_containment * len(ranks) - 1e-9)
        # Prefix filter: a block with none of these words cannot reach the minimum overlap.
        for position, token in enumerate(ranks[: len(ranks) - min_overlap + 1]):
            index_rows.append(
                (
                    token,
                    position,
                    template_id,
                    template.label,
                    template.family,
                    ranks,
                    min_overlap,
                )
            )
    index_schema = "token int, place int, template int, label string, family string, ranks array<int>, needed int"
    prefix_index = create_literal_df(blocks.sparkSession, index_rows, index_schema)
    rank_map = from_json(lit(json.dumps(rank_by_word)), "map<string,int>")
    prefix_words = sorted({words_by_rank[token] for token, *_ in index_rows})
    candidate_blocks = blocks.filter(
        exists("words", lambda word: word.isin(prefix_words))
    )
    token_sets = evaluate_once(
        candidate_blocks,
        tokens=sort_array(transform("words", lambda word: rank_map[word])),
    )
    global_min_overlap = min((min_overlap for *_, min_overlap in index_rows), default=1)
    prefix = F.slice(
        "tokens", 1, greatest(size("tokens") - global_min_overlap + 1, lit(0))
    )
    probes = token_sets.select(
        "row", "block", "tokens", posexplode(prefix).alias("position", "token")
    )
    length_filter = "size(tokens) >= needed"
    positional_filter = "least(size(tokens) - position, size(ranks) - place) >= needed"
    candidate_pairs = probes.join(broadcast(prefix_index), "token").filter(
        f"{length_filter} AND {positional_filter}"
    )
    # Keep each pair only at its first shared token, which avoids a deduplication step.
    verified_pairs = evaluate_once(
        candidate_pairs, shared=array_intersect("ranks", "tokens")
    ).filter("shared[0] = token AND size(shared) >= needed")
    score_expr = (
        "struct(size(shared) / size(ranks) AS containment, size(shared) AS words)"
    )
    matches_by_family = verified_pairs.groupBy("row", "block", "family").agg(
        expr(f"collect_list(struct(template, label, {score_expr} AS fit)) AS members"),
        expr(f"max({score_expr}) AS best"),
    )
    return matches_by_family.select(
        "row", "block", "best", inline("members")
    ).selectExpr(
        "row",
        "struct(block, template, label, fit.containment, fit = best AS closest) AS match",
    )
