"""Pagination: fetch a single page, or assign page numbers to a whole table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit

from arqueo.operators.ranking import collect_by_position
from arqueo.operators.running import group_size, row_number, with_running_measures
from arqueo.operators.slicing import get_rows_per_task

PAGE_SIZE = 20


class Page(NamedTuple):
    """One page of a result set with ``total`` rows. The page ``number`` is 0-based."""

    rows: DataFrame
    number: int
    size: int
    total: int

    @property
    def pages(self) -> int:
        return -(-self.total // self.size)

    @property
    def is_last(self) -> bool:
        return self.number + 1 >= self.pages


def get_page(
    df: DataFrame,
    order_by: Sequence[str],
    page: int,
    page_size: int,
    descending: bool = False,
) -> Page:
    """Return one page of rows sorted by ``order_by``, which must be unique.

    An offset collects all preceding rows in one task, so deep pages use row numbers computed in slices instead.
    """
    if page < 0 or page_size < 1:
        raise ValueError(
            f"pages count from 0 and hold at least one row, got page {page} of size {page_size}"
        )
    if page * page_size <= get_rows_per_task(df.sparkSession):
        page_df = (
            df.orderBy(*order_by, ascending=not descending)
            .offset(page * page_size)
            .limit(page_size)
        )
    else:
        numbered_df = with_running_measures(
            df, [], order_by, descending, _place=row_number()
        )
        page_df = (
            numbered_df.filter(page_index(col("_place"), page_size) == page)
            .orderBy("_place")
            .drop("_place")
        )
    return Page(page_df, page, page_size, df.count())


def page_index(row_num: Column, page_size: int) -> Column:
    """Return the 0-based page index for the 1-based ``row_num``."""
    if page_size < 1:
        raise ValueError(f"page size must be positive, got {page_size}")
    return call_function("div", row_num - 1, lit(page_size))


def page_count(row_count: Column, page_size: int) -> Column:
    """Return the number of pages needed for ``row_count`` rows."""
    return page_index(row_count + page_size, page_size)


def page_columns(
    row_num: Column, row_count: Column, page_size: int
) -> dict[str, Column]:
    """Return the pagination columns for the 1-based ``row_num`` in a result set of ``row_count`` rows."""
    page = page_index(row_num, page_size)
    total_pages = page_count(row_count, page_size)
    return {
        "pagina": page,
        "position": ((row_num - 1) % page_size + 1).cast("int"),
        "total_elementos": row_count,
        "total_paginas": total_pages,
        "ultima": page == total_pages - 1,
    }


def build_page_documents(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    item: Column,
    page_size: int,
) -> DataFrame:
    """Build one row per key and page, with the page's items in ``contenido`` sorted by ``order_by``."""
    metadata_columns = ("total_elementos", "total_paginas", "ultima")
    return (
        with_running_measures(
            df, keys, order_by, place=row_number(), count=group_size()
        )
        .withColumns(page_columns(col("place"), col("count"), page_size))
        .groupBy(*keys, "pagina", *metadata_columns)
        .agg(collect_by_position(item).alias("contenido"))
        .select(*keys, "pagina", "contenido", *metadata_columns)
    )
