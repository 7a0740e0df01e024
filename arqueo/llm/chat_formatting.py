"""Convert reply trees to training conversations with a loss mask, using only DataFrame functions.

A turn is formatted as ``<turn>role<says>text</turn>`` followed by a newline. Roles and texts are
escaped by inserting a backslash after every backslash and after the ``<`` of those three markers,
so markers in the output are unambiguous and the original values can be recovered.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    isnotnull,
    lag,
    length,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from arqueo.llm.frames import null_to_empty
from arqueo.sources.scratch import stage, stage_with_metrics

OPEN = "<turn>"
SAYS = "<says>"
CLOSE = "</turn>\n"


def escape(text: Column) -> Column:
    return regexp_replace(text, r"\\|<(?=/?turn>|says>)", r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert linear conversations to reply trees, linking each ``turn`` of a ``conv_id`` to the previous one (nulls last)."""
    turn_window = Window.partitionBy("conv_id").orderBy(asc_nulls_last("message_id"))
    messages = turns.select("conv_id", col("turn").alias("message_id")).distinct()
    return messages.select(
        "*",
        lag("message_id").over(turn_window).alias("parent_id"),
        lit(0.0).alias("score"),
    )


def select_best_paths(replies: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return each conversation's top ``branches`` root-to-leaf paths by mean score, or all paths if ``None``.

    ``replies`` has ``conv_id``, ``message_id``, ``parent_id`` and ``score``. The result has a row for
    each message of each path: ``conv_id``, ``branch`` (1-based), the path's ``score``, ``position``
    (1-based) and ``message_id``. Ancestors are resolved by pointer doubling with self-joins, so
    depth ``d`` takes log ``d`` steps, and no row ever holds a whole path.

    Ties go to the longer path, then to the smaller leaf id. A null score counts as 0, and null is a valid
    id. A message whose parent is null or missing is a root. Duplicate messages are merged using the highest
    score and smallest parent id. Messages in or below a cycle have no root and are excluded.
    """
    nodes = stage(
        replies.groupBy(_node_key("conv_id", "message_id").alias("node"))
        .agg(
            F.min("parent_id").alias("parent_id"),
            coalesce(F.max("score"), lit(0.0)).alias("total"),
        )
        .select(
            "node",
            when(isnotnull("parent_id"), _node_key("node.conv_id", "parent_id")).alias(
                "up"
            ),
            "total",
        )
    )
    parent_lookup = nodes.select(col("node").alias("up"), col("node").alias("parent"))
    ancestor_tables = _build_ancestor_tables(
        nodes.join(parent_lookup, "up", "left").selectExpr(
            "node", "parent AS up", "total", "1L AS depth"
        )
    )
    rooted = reduce(
        DataFrame.union, (table.filter("up IS NULL") for table in ancestor_tables)
    )
    leaves = rooted.join(nodes.selectExpr("up AS node").distinct(), "node", "left_anti")
    scored = leaves.selectExpr("node", "total / depth AS score", "depth AS position")
    rank_window = Window.partitionBy("node.conv_id").orderBy(
        desc("score"), desc("position"), "node.message_id"
    )
    paths = scored.withColumn("branch", row_number().over(rank_window))
    if branches is not None:
        paths = paths.filter(col("branch") <= branches)
    for power, table in reversed(list(enumerate(ancestor_tables[:-1]))):
        ancestors = table.filter("up IS NOT NULL").select("node", "up")
        stack_expr = f"stack(2, node, position, up, position - {1 << power}L) AS (node, position)"
        paths = (
            paths.join(ancestors, "node", "left")
            .selectExpr("branch", "score", stack_expr)
            .filter("node IS NOT NULL")
        )
    return paths.select(
        "node.conv_id", "branch", "score", "position", "node.message_id"
    )


def format_paths(
    paths: DataFrame, messages: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Format each path from ``select_best_paths`` as a single row.

    The result has ``conv_id``, ``branch``, ``score``, ``text`` and ``loss_spans``. ``messages`` has
    ``conv_id``, ``message_id``, ``role`` and ``text``. The spans cover the text of ``trained_role``
    turns, with a 0-based ``start`` and a ``length`` in both code points and bytes.

    A null role or text is treated as empty. Rows that share a message id, including exact duplicates,
    each become a turn at that position, ordered by role and text. Empty input returns no rows.
    """
    keyed_messages = messages.select(
        _node_key("conv_id", "message_id").alias("node"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    path_nodes = paths.select(
        _node_key("conv_id", "message_id").alias("node"),
        "conv_id",
        "branch",
        "score",
        "position",
    )
    # Sort on the raw values, because escaping would change the order of tied rows.
    turn_window = Window.partitionBy("conv_id", "branch").orderBy(
        "position", "role", "text"
    )
    turns = path_nodes.join(keyed_messages, "node").select(
        "conv_id",
        "branch",
        "score",
        row_number().over(turn_window).alias("number"),
        (col("role") == trained_role).alias("trained"),
        concat(lit(OPEN), escape(col("role")), lit(SAYS)).alias("head"),
        escape(col("text")).alias("body"),
    )
    cumulative_window = (
        Window.partitionBy("conv_id", "branch")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span_fields = []
    for prefix, length_fn in (("", length), ("byte_", octet_length)):
        end = F.sum(length_fn("head") + length_fn("body") + len(CLOSE)).over(
            cumulative_window
        ) - len(CLOSE)
        span_fields += [
            (end - length_fn("body")).alias(f"{prefix}start"),
            length_fn("body").alias(f"{prefix}length"),
        ]
    turn_text = concat("head", "body", lit(CLOSE))
    turn = struct(
        "number",
        turn_text.alias("text"),
        when(col("trained"), struct(*span_fields)).alias("span"),
    )
    conversations = (
        turns.select("conv_id", "branch", "score", turn.alias("turn"))
        .groupBy("conv_id", "branch", "score")
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )
    return conversations.selectExpr(
        "conv_id",
        "branch",
        "score",
        "concat_ws('', turns.text) AS text",
        "array_compact(turns.span) AS loss_spans",
    )


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Apply ``format_paths`` to linear conversations (``conv_id``, ``turn``, ``role``, ``text``), keeping every row."""
    messages = turns.select("conv_id", col("turn").alias("message_id"), "role", "text")
    return format_paths(
        select_best_paths(turns_to_reply_trees(turns)), messages, trained_role
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""
    turns = transform(
        array_remove(split(text, CLOSE), ""),
        lambda turn: split(turn, f"{OPEN}|{SAYS}", 3),
    )
    return transform(
        turns,
        lambda turn: struct(
            unescape(turn[1]).alias("role"), unescape(turn[2]).alias("text")
        ),
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_spans(text_bytes: Column) -> Column:
        segments = transform(
            loss_spans,
            lambda span: substring(
                text_bytes, span["byte_start"] + 1, span["byte_length"]
            ),
        )
        return transform(segments, lambda segment: unescape(segment.cast("string")))

    # Pass the bytes as a lambda argument so they are copied once rather than once per span.
    return transform(array(text.cast("binary")), extract_spans)[0]


def _node_key(conv_id_col: str, message_id_col: str) -> Column:
    """Build a null-safe join key. Structs compare equal even when their fields are null."""
    return struct(
        col(conv_id_col).alias("conv_id"), col(message_id_col).alias("message_id")
    )


def _build_ancestor_tables(ancestors: DataFrame) -> list[DataFrame]:
    """Build ancestor tables by pointer doubling.

    Table ``k`` maps each unresolved node to its ancestor ``2**k`` levels ``up``, with the ``total``
    and ``depth`` accumulated below that ancestor. A node is resolved, and its ``up`` is null, once its
    path includes the root. If an iteration resolves no nodes, only cycles remain.
    """
    tables: list[DataFrame] = []
    while True:
        table, metrics = stage_with_metrics(
            ancestors, size=count("*"), unfinished=count("up")
        )
        ancestor_lookup = reduce(
            DataFrame.union,
            (previous.filter("up IS NULL") for previous in tables),
            table,
        )
        tables.append(table)
        if metrics["unfinished"] in (0, metrics["size"]):
            return tables
        ancestors = table.join(
            ancestor_lookup.toDF("up", "further", "more", "deeper"), "up"
        ).selectExpr(
            "node", "further AS up", "total + more AS total", "depth + deeper AS depth"
        )
