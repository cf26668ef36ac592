"""Corpus-level text analysis: tokenization, term extraction and an inverted index stored as three tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelindex.functions.analyzer import Analyzer, is_in_words, tokens
from reelindex.functions.columns import bind, evaluate_once
from reelindex.functions.positions import place, to_gaps
from reelindex.operators.key_filter import bloom_prefilter
from reelindex.runtime import materialize, ensure_parallelism, stage_as_parquet
from reelindex.schemas import NAME_LIST_COLUMNS, PEOPLE_LIST_COLUMNS

FULL_TEXT_FIELDS = ("title", "description")
PERSON_FIELDS = {
    role: f"{people_column}.name" for role, people_column in PEOPLE_LIST_COLUMNS.items()
}
TEXT_FIELDS = (*FULL_TEXT_FIELDS, *NAME_LIST_COLUMNS.values(), *PERSON_FIELDS.values())


def concat_full_text() -> Column:
    """Concatenate the title and description into one string."""
    return F.concat_ws(" ", *FULL_TEXT_FIELDS)


def _field_entries(fields: Iterable[str]) -> Column:
    def entry(field: str) -> Column:
        texts = F.array(field) if field in FULL_TEXT_FIELDS else F.col(field)
        return F.struct(F.lit(field).alias("field"), texts.alias("texts"))

    return F.array(*map(entry, fields))


def _hash_entry(entry: Column) -> Column:
    return F.unhex(F.sha2(F.to_json(entry), 256))


def extract_field_texts(
    documents: DataFrame, fields: Iterable[str] = TEXT_FIELDS
) -> DataFrame:
    """Return one (id, field, texts) row per document and field, wrapping scalar fields in a one-element array."""
    return documents.select("id", F.inline(_field_entries(fields)))


def get_changed_texts(old_documents: DataFrame, new_documents: DataFrame) -> DataFrame:
    """Return the (id, field, texts) rows of ``new_documents`` that are new or changed since ``old_documents``."""
    digests = F.flatten(
        F.collect_list(F.transform(_field_entries(TEXT_FIELDS), _hash_entry))
    )
    old_digests = (
        bloom_prefilter(old_documents, "id", new_documents.select("id"))
        .groupBy("id")
        .agg(digests.alias("digests"))
    )
    changed_entries = F.filter(
        _field_entries(TEXT_FIELDS),
        lambda x: ~F.array_contains("digests", _hash_entry(x)).eqNullSafe(True),
    )
    return new_documents.join(old_digests, "id", "left").select(
        "id", F.inline(changed_entries)
    )


def _texts(documents: DataFrame, fields: Iterable[str]) -> DataFrame:
    return extract_field_texts(ensure_parallelism(documents), fields).select(
        "id", "field", F.posexplode("texts").alias("elem", "text")
    )


def build_token_table(
    documents: DataFrame, fields: Iterable[str] = TEXT_FIELDS
) -> DataFrame:
    """Tokenize documents into (id, field, elem, pos, token) rows.

    ``elem`` is the text's index in the field's array, and ``pos`` is the token's position in that text.
    """
    exploded_tokens = F.posexplode(tokens(F.col("text"))).alias("pos", "token")
    return _texts(documents, fields).select("id", "field", "elem", exploded_tokens)


def remove_stop_words(token_table: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Drop rows whose ``token`` is an English or Russian stop word."""
    return token_table.filter(
        ~is_in_words(
            F.col("token"), analyzer.english_stop_words | analyzer.russian_stop_words
        )
    )


def build_vocabulary(token_table: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return each distinct ``token`` with its ``term`` (null for stop words) and its number of ``occurrences``."""
    term = analyzer.filter_tokens(F.array("token"))[0]
    return token_table.groupBy("token").agg(
        term.alias("term"), F.count("*").alias("occurrences")
    )


def build_term_table(
    documents: DataFrame, analyzer: Analyzer, fields: Iterable[str] = TEXT_FIELDS
) -> DataFrame:
    """Return one (id, field, elem, pos, term) row per term occurrence. Removed stop words leave gaps in ``pos``."""
    terms = F.posexplode(analyzer.positioned_terms(F.col("text"))).alias("pos", "term")
    return (
        _texts(documents, fields)
        .select("id", "field", "elem", terms)
        .filter(F.col("term").isNotNull())
    )


def build_unranked_postings(
    documents: DataFrame, analyzer: Analyzer, fields: Iterable[str] = TEXT_FIELDS
) -> DataFrame:
    """Return distinct (field, term, id) postings. Term frequencies are omitted, as unranked search doesn't need them."""
    terms = F.explode(analyzer.distinct_terms(F.concat_ws(" ", "texts"))).alias("term")
    return extract_field_texts(ensure_parallelism(documents), fields).select(
        "field", terms, "id"
    )


def count_terms(sorted_terms: Column, positions: Column | None = None) -> Column:
    """Run-length encode a non-empty sorted array of terms into an array of (term, tf) structs.

    If the occurrences' ``positions`` are given, they must be ascending for each term, and each struct also
    includes them delta-encoded as ``gaps``.
    """

    def is_run_end(end: Column) -> Column:
        return ~F.get(sorted_terms, end - 1).eqNullSafe(F.get(sorted_terms, end))

    def encode_run(start: Column, end: Column) -> Column:
        gaps = (
            []
            if positions is None
            else [
                bind(F.slice(positions, start + 1, end - start), to_gaps).alias("gaps")
            ]
        )
        return F.struct(
            F.get(sorted_terms, start).alias("term"),
            (end - start).cast("long").alias("tf"),
            *gaps,
        )

    def encode_runs(run_ends: Column) -> Column:
        return F.transform(
            run_ends,
            lambda end, i: encode_run(
                F.coalesce(F.get(run_ends, i - 1), F.lit(0)), end
            ),
        )

    return bind(
        F.filter(F.sequence(F.lit(1), F.size(sorted_terms)), is_run_end), encode_runs
    )


def _term_occurrences(analyzer: Analyzer) -> Column:
    """Return a select expression for the sorted ``terms`` of ``texts`` and their positions (``places``)."""

    def extract_occurrences(text: Column, element_index: Column) -> Column:
        terms = analyzer.positioned_terms(F.coalesce(text, F.lit("")))
        return F.transform(
            terms,
            lambda term, i: F.struct(
                term.alias("term"), place(element_index, i).alias("place")
            ),
        )

    sorted_occurrences = F.sort_array(
        F.filter(
            F.flatten(F.transform("texts", extract_occurrences)),
            lambda x: x.term.isNotNull(),
        )
    )
    return F.inline(
        F.array(
            bind(
                sorted_occurrences,
                lambda x: F.struct(x.term.alias("terms"), x.place.alias("places")),
            )
        )
    )


def build_term_vectors(
    texts: DataFrame, analyzer: Analyzer, with_positions: bool = False
) -> DataFrame:
    """Compute ``field_length`` and term ``counts`` for each (id, field, texts) row that has terms, without a shuffle."""
    if with_positions:
        analyzed = texts.select("id", "field", _term_occurrences(analyzer))
    else:
        terms = F.sort_array(analyzer.terms(F.concat_ws(" ", "texts")))
        analyzed = texts.select("id", "field", evaluate_once(terms).alias("terms"))
    return analyzed.filter(F.size("terms") > 0).select(
        "id",
        "field",
        F.size("terms").cast("long").alias("field_length"),
        count_terms(F.col("terms"), F.col("places") if with_positions else None).alias(
            "counts"
        ),
    )


@dataclass(frozen=True)
class TextIndex:
    """An inverted index represented as three DataFrames.

    postings: field, term, id, tf, field_length, plus ``gaps`` if built with positions
    terms: field, term, doc_freq, total_freq
    fields: field, field_docs, total_length
    """

    postings: DataFrame
    terms: DataFrame
    fields: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        analyzer: Analyzer,
        fields: Iterable[str] = TEXT_FIELDS,
        with_positions: bool = True,
    ) -> "TextIndex":
        return cls.of_texts(
            extract_field_texts(ensure_parallelism(documents), fields),
            analyzer,
            with_positions,
        )

    @classmethod
    def of_texts(
        cls, texts: DataFrame, analyzer: Analyzer, with_positions: bool = True
    ) -> "TextIndex":
        """Build an index from (id, field, texts) rows, analyzing them once and deriving all three tables from the result."""
        vectors = materialize(build_term_vectors(texts, analyzer, with_positions))
        return cls._of_views(
            vectors.select("field", "id", "field_length", F.inline("counts")), vectors
        )

    @classmethod
    def of_terms(
        cls,
        documents: DataFrame,
        analyzer: Analyzer,
        fields: Iterable[str],
        query_terms: DataFrame,
        with_positions: bool = False,
    ) -> "TextIndex":
        """Build a partial index for ranking by the ``term`` values in ``query_terms``.

        Texts are analyzed once. Only the postings for these terms and the length of each field are retained.
        """
        vectors = build_term_vectors(
            extract_field_texts(ensure_parallelism(documents), fields),
            analyzer,
            with_positions,
        )
        postings = (
            vectors.select("field", "id", "field_length", F.posexplode("counts"))
            .select("*", "col.*")
            .drop("col")
        )
        flagged = postings.join(
            query_terms.select("term", F.lit(True).alias("is_wanted")).distinct(),
            "term",
            "left",
        )
        is_query_term = F.col("is_wanted")
        is_first_term = F.col("pos") == 0
        staged = stage_as_parquet(flagged.filter(is_query_term | is_first_term))
        return cls._of_views(staged.filter(is_query_term), staged.filter(is_first_term))

    @classmethod
    def _of_views(cls, postings: DataFrame, field_lengths: DataFrame) -> "TextIndex":
        return cls(
            postings.select(
                "field",
                "term",
                "id",
                "tf",
                "field_length",
                *{"gaps"}.intersection(postings.columns),
            ),
            postings.groupBy("field", "term").agg(
                F.count("*").alias("doc_freq"), F.sum("tf").alias("total_freq")
            ),
            field_lengths.groupBy("field").agg(
                F.count("*").alias("field_docs"),
                F.sum("field_length").alias("total_length"),
            ),
        )

    def statistics(self) -> DataFrame:
        """Return ranking statistics per field and term: frequencies, mean field length and BM25 ``idf``."""
        doc_count = F.col("field_docs")
        doc_freq = F.col("doc_freq")
        # The field totals are safe to broadcast: one row per field, and at most eight fields.
        return self.terms.join(F.broadcast(self.fields), "field").select(
            "field",
            "term",
            "doc_freq",
            "total_freq",
            "field_docs",
            (F.col("total_length") / doc_count).alias("mean_length"),
            F.log1p((doc_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf"),
        )


def get_doc_freq_changes(old_index: TextIndex, new_index: TextIndex) -> DataFrame:
    """Return the (field, term) pairs whose document frequency differs between two indexes."""
    old_freqs = old_index.terms.select(
        "field", "term", F.col("doc_freq").alias("old_doc_freq")
    )
    new_freqs = new_index.terms.select(
        "field", "term", F.col("doc_freq").alias("new_doc_freq")
    )
    joined = old_freqs.join(new_freqs, ["field", "term"], "full").fillna(0)
    return joined.filter(F.col("old_doc_freq") != F.col("new_doc_freq"))
