"""Jobs that each run one kind of saved search against the stored documents.

When ``text_index_dir`` is given, jobs use that inverted index instead of analysing documents.
Similarly, ``filter_index_dir`` lets jobs skip most documents. Without an index, a job does one full scan.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelindex.functions.analyzer import Analyzer
from reelindex.operators import filters, positional, search
from reelindex.operators.corpus import (
    PERSON_FIELDS,
    FULL_TEXT_FIELDS,
    TextIndex,
    build_unranked_postings,
)
from reelindex.operators.top_hits import Impacts
from reelindex.runtime import resolve_job_dir, stage_as_parquet
from reelindex.schemas import NAME_LIST_COLUMNS
from reelindex.sinks.filter_index import FilterIndex
from reelindex.sinks.text_index import TextIndexStore
from reelindex.sources.tables import read_analyzer, read_table


def saved_searches(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    return read_table(spark, source_dir, "search_requests").filter(
        F.col("kind") == kind
    )


def _read_inputs(
    spark: SparkSession, source_dir: str, kind: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, "movie_index"), saved_searches(
        spark, source_dir, kind
    )


def _read_text_inputs(
    spark: SparkSession, source_dir: str, kind: str
) -> tuple[DataFrame, DataFrame, Analyzer]:
    return *_read_inputs(spark, source_dir, kind), read_analyzer(spark, source_dir)


def _load_or_build_index(
    query_terms: DataFrame,
    documents: DataFrame,
    analyzer: Analyzer,
    text_index_dir: str | None,
    fields: Iterable[str] = FULL_TEXT_FIELDS,
    positions: bool = False,
) -> TextIndex:
    """Load the index entries for ``query_terms`` from ``text_index_dir`` if given; otherwise build and write them."""
    if text_index_dir:
        return TextIndexStore(documents.sparkSession, text_index_dir).lookup(
            fields, query_terms
        )
    return TextIndex.of_terms(documents, analyzer, fields, query_terms, positions)


def _get_postings(
    documents: DataFrame,
    requests: DataFrame,
    analyzer: Analyzer,
    fields: Iterable[str],
    text_index_dir: str | None,
) -> DataFrame:
    if text_index_dir:
        query_terms = search.query_terms(requests, analyzer)
        return (
            TextIndexStore(documents.sparkSession, text_index_dir)
            .lookup(fields, query_terms)
            .postings
        )
    return build_unranked_postings(documents, analyzer, fields)


def text_search(
    spark: SparkSession, source_dir: str, text_index_dir: str | None = None
) -> DataFrame:
    """Rank documents by BM25 over title and description, and return the top 10 hits per query."""
    documents, requests, analyzer = _read_text_inputs(spark, source_dir, "text")
    query_terms = stage_as_parquet(search.query_terms(requests, analyzer))
    return Impacts.of(
        _load_or_build_index(query_terms, documents, analyzer, text_index_dir),
        query_terms,
    ).best_hits(query_terms)


def filtered_search(
    spark: SparkSession, source_dir: str, text_index_dir: str | None = None
) -> DataFrame:
    """Return the top 10 hits and total hit count per query, after applying its genre and rating filters."""
    documents, requests, analyzer = _read_text_inputs(spark, source_dir, "filtered")
    index = _load_or_build_index(
        search.query_terms(requests, analyzer), documents, analyzer, text_index_dir
    )
    return search.best_filtered_hits(
        search.bm25_scores(index, requests, analyzer), documents, requests
    )


def search_facets(
    spark: SparkSession, source_dir: str, text_index_dir: str | None = None
) -> DataFrame:
    """Compute genre facets (hit count and mean rating) over all hits of each text query."""
    documents, requests, analyzer = _read_text_inputs(spark, source_dir, "text")
    postings = _get_postings(
        documents, requests, analyzer, FULL_TEXT_FIELDS, text_index_dir
    )
    return search.genre_facets(
        search.any_term_hits(postings, requests, analyzer), documents
    )


def search_by_name(
    spark: SparkSession, source_dir: str, text_index_dir: str | None = None
) -> DataFrame:
    """Find films by matching query terms against the names in one role; terms may match different people."""
    documents, requests, analyzer = _read_text_inputs(spark, source_dir, "name")
    postings = _get_postings(
        documents, requests, analyzer, NAME_LIST_COLUMNS.values(), text_index_dir
    )
    return search.name_matches(postings, requests, analyzer)


def phrase_search(
    spark: SparkSession, source_dir: str, text_index_dir: str | None = None
) -> DataFrame:
    """Count phrase matches in titles and descriptions; term order and relative positions must match the query."""
    documents, requests, analyzer = _read_text_inputs(spark, source_dir, "phrase")
    index = _load_or_build_index(
        search.query_terms(requests, analyzer),
        documents,
        analyzer,
        text_index_dir,
        positions=True,
    )
    return positional.phrase_matches(index, requests, analyzer)


def nested_person_filter(
    spark: SparkSession, source_dir: str, text_index_dir: str | None = None
) -> DataFrame:
    """Find films in which a single person matches all id and name conditions."""
    documents, requests, analyzer = _read_text_inputs(spark, source_dir, "name")
    query_terms = search.query_terms(requests, analyzer)
    index = _load_or_build_index(
        query_terms,
        documents,
        analyzer,
        text_index_dir,
        PERSON_FIELDS.values(),
        positions=True,
    )
    return positional.person_matches(index, documents, requests, analyzer)


def filter_index(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``filter_index`` for keyword and rating filters, and count documents per genre from its bitmaps."""
    path = f"{resolve_job_dir(spark, output_dir)}/filter_index"
    return FilterIndex.write(
        read_table(spark, source_dir, "movie_index"), path
    ).genre_sizes()


def keyword_filter(
    spark: SparkSession, source_dir: str, filter_index_dir: str | None = None
) -> DataFrame:
    """Find documents by exact id, genre or title."""
    if filter_index_dir:
        return FilterIndex.read(spark, filter_index_dir).keyword_matches(
            saved_searches(spark, source_dir, "keyword")
        )
    return filters.keyword_matches(*_read_inputs(spark, source_dir, "keyword"))


def rating_range(
    spark: SparkSession, source_dir: str, filter_index_dir: str | None = None
) -> DataFrame:
    """Find documents by rating range, comparing as 32-bit floats to match search engine precision."""
    if filter_index_dir:
        return FilterIndex.read(spark, filter_index_dir).rating_matches(
            saved_searches(spark, source_dir, "range")
        )
    return filters.rating_matches(*_read_inputs(spark, source_dir, "range"))


def title_suggest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Autocomplete each prefix with the top 10 matching titles by rating."""
    return filters.title_completions(*_read_inputs(spark, source_dir, "prefix"))


def fuzzy_title_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find titles using fuzzy matching to tolerate typos."""
    return filters.fuzzy_title_matches(*_read_inputs(spark, source_dir, "fuzzy"))


def sort_by_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign row numbers to all documents ordered by raw title, for alphabetical listings and pagination."""
    return filters.title_order(read_table(spark, source_dir, "movie_index"))
