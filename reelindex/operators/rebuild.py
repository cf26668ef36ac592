"""Incremental rebuild of the documents affected by changes, using the same query plan for any number of ids."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from reelindex.operators.changes import affected_film_ids
from reelindex.operators.documents import build_documents
from reelindex.runtime import cached
from reelindex.sources.catalogue import Catalogue


def build_documents_for_ids(catalogue: Catalogue, film_ids: DataFrame) -> DataFrame:
    """Build the current documents for the films in the ``id`` column of the cached DataFrame ``film_ids``.

    Films, links and persons are prefiltered before joining, with a filter that is broadcast for any number of ids,
    so unrelated rows stay out of the shuffles. With keyed files or a database, most are also skipped at read time.
    """
    return build_documents(catalogue.only_films(film_ids).only_credited())


@contextmanager
def touched_documents(catalogue: Catalogue, changes: DataFrame) -> Iterator[DataFrame]:
    """Yield the documents of films affected by distinct (entity, id) ``changes``, for use in a ``with`` block."""
    with cached(affected_film_ids(catalogue, changes)) as film_ids:
        yield build_documents_for_ids(catalogue, film_ids)
