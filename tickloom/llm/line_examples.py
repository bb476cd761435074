"""Size-limited training samples with each line labelled as content or boilerplate.

An example consists of a ``text`` and a ``content`` array with one label per line. At most
``max_examples`` are sampled by id hash, and any with more than ``max_lines`` lines are then dropped.
The model is fitted on a single machine, so these two limits cap the size of its training set.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, xxhash64

from tickloom.functions.expressions import aliased_exprs
from tickloom.llm.quality import drop_low_quality
from tickloom.workspace import checkpoint_dataframe

MAX_EXAMPLES = 2000
MAX_LINES = 100

_NON_VISIBLE_HTML = r"(?is)<(head|script|style)\b.*?</\1\s*>|<!--.*?-->"
_MAIN_CONTENT = r"(?is)^(.*?)(<(article|main)\b.*</\3\s*>)(.*)$"
_LINE_BREAK = (
    r"(?i)</?(article|br|div|footer|h[1-6]|header|li|main|nav|p|section|tr|ul)\b[^>]*>"
)
# Only the HTML entities that affect line classification.
_HTML_ENTITIES = {
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&lt;": "<",
    "&gt;": ">",
    "&amp;": "&",
}


def examples_from_ratings(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_lines: int = MAX_LINES,
) -> DataFrame:
    """Label all of a document's lines as content if its ``quality`` is 1, or boilerplate if 0.

    Documents with conflicting ratings, or with a missing text, rating or id, are skipped.
    """
    avg_ratings_df = ratings.groupBy("doc_id").agg(avg("quality").alias("quality"))
    sampled_df = _sample_by_hash(
        avg_ratings_df.filter("quality IN (0, 1)"), max_examples, "doc_id"
    )
    rated_df = docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    labelled_df = rated_df.selectExpr(
        "text", f"{_label_lines('text', 'quality = 1')} AS content"
    )
    return _sample_and_truncate(labelled_df, max_examples, max_lines)


def examples_from_pages(
    pages: DataFrame, max_examples: int = MAX_EXAMPLES, max_lines: int = MAX_LINES
) -> DataFrame:
    """Label lines in a page's ``article`` or ``main`` element as content, the rest as boilerplate.

    Pages with neither element are skipped. Markup cannot distinguish articles from spam, so pages
    whose main content is rejected by the untrained quality model are skipped too.
    """
    sampled_df = _sample_by_hash(pages.select("page_id"), max_examples, "page_id")
    visible_df = pages.join(broadcast(sampled_df), "page_id", "left_semi").selectExpr(
        f"regexp_replace(html, r'{_NON_VISIBLE_HTML}', '') AS html"
    )
    sections = {
        name: _html_to_text(f"regexp_extract(html, r'{_MAIN_CONTENT}', {group})")
        for name, group in (("above", 1), ("text", 2), ("below", 4))
    }
    # Checkpoint so the quality filter is not pushed down below the join and run on every page.
    articles_df = drop_low_quality(
        checkpoint_dataframe(visible_df.selectExpr(*aliased_exprs(sections)))
    )
    labels = (_label_lines(name, str(name == "text")) for name in sections)
    labelled_df = articles_df.selectExpr(
        r"concat_ws('\n', above, text, below) AS text",
        f"concat({', '.join(labels)}) AS content",
    )
    return _sample_and_truncate(labelled_df, max_examples, max_lines)


def _html_to_text(html_expr: str) -> str:
    text_expr = rf"regexp_replace(regexp_replace({html_expr}, r'{_LINE_BREAK}', '\n'), '<[^>]*>', '')"
    for entity, character in _HTML_ENTITIES.items():
        text_expr = f"replace({text_expr}, '{entity}', '{character}')"
    return rf"regexp_replace({text_expr}, r'\n\s+', '\n')"


def _label_lines(text_expr: str, label_expr: str) -> str:
    return rf"array_repeat({label_expr}, regexp_count({text_expr}, '\n') + 1)"


def _sample_and_truncate(
    examples: DataFrame, max_examples: int, max_lines: int
) -> DataFrame:
    """Drop examples over ``max_lines``, then reapply ``max_examples`` since ids may be duplicated."""
    filtered_df = examples.filter(f"array_size(content) <= {max_lines}")
    return _sample_by_hash(filtered_df, max_examples, "text", "content")


def _sample_by_hash(df: DataFrame, max_rows: int, *hash_columns: str) -> DataFrame:
    return df.orderBy(xxhash64(*hash_columns)).limit(max_rows)
