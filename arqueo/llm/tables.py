"""Corpus table definitions."""

from arqueo.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    spread_by=("doc_id",),
)
PAGES = Table(
    "pages", "page_id bigint, url string, html string", spread_by=("page_id",)
)
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
BENCHMARK = Table("benchmark", "item_id bigint, text string")
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
